"""Jobs that validate, register, compile and index queries, and detect redundant ones."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.operators import documents, presearch, queries, redundancy
from wordweir.operators.matching import FormIndex
from wordweir.plans.inputs import JobInputs
from wordweir.session import materialize
from wordweir.sources.stored import BatchTable, SnapshotTable
from wordweir.streaming.registry import QUARANTINE_SCHEMA, QueryRegistrar


def parse_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate query messages and quarantine the invalid ones with the rejection reason."""
    inputs = JobInputs(spark, data_dir)
    records = (
        inputs.read("query_messages")
        .select("msg_id", "arrived_at", "payload")
        .distinct()
    )
    parsed = materialize(queries.parse_queries(records))
    quarantine = BatchTable(spark, f"{inputs.output}/quarantine", QUARANTINE_SCHEMA)
    quarantine.append(parsed.filter("status <> 'ok'"))
    return parsed.select("msg_id", "query_id", "status", "terms", "min_match")


def register_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the query topic into the registry. Registration is idempotent."""
    inputs = JobInputs(spark, data_dir)
    registrar = QueryRegistrar(spark, inputs.output)
    return registrar.run(
        inputs.stream("query_messages"), checkpoint=inputs.checkpoint
    ).read()


def compile_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile each query into required and optional clauses under the all-terms rule."""
    inputs = JobInputs(spark, data_dir)
    return queries.compile_clauses(inputs.registry(), inputs.analyzer_stop_words)


def select_anchor_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each query's most selective clause and write a lookup table of its tokens."""
    inputs = JobInputs(spark, data_dir)
    anchored_queries = presearch.with_anchor_clauses(
        inputs.tokenized(), inputs.registry(), inputs.analyzer_stop_words
    )
    anchors = materialize(
        anchored_queries.selectExpr("query_id", "inline(anchor_clauses)")
    )
    lookup_table = SnapshotTable(
        spark, inputs.output, "token string, query_id string, clause_no int"
    )
    lookup_table.replace(
        documents.build_postings(anchors, "*").sortWithinPartitions("token")
    )
    return anchors.select("query_id", "clause_no", "occur", "weight")


def equivalent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queries that differ textually but are semantically equivalent."""
    return redundancy.group_equivalent_queries(JobInputs(spark, data_dir).forms())


def subsumed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each query with the broader queries that subsume it."""
    return redundancy.find_subsumed_queries(JobInputs(spark, data_dir).forms())


def query_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of non-equivalent queries that share at least half of their matches."""
    inputs = JobInputs(spark, data_dir)
    return redundancy.find_overlapping_queries(
        _match_canonical_queries(inputs, inputs.forms())
    )


def query_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queries into families: connected components over equivalence and overlap edges."""
    inputs = JobInputs(spark, data_dir)
    compiled = materialize(
        queries.compile_forms(inputs.registry(), inputs.analyzer_stop_words)
    )
    forms = queries.filter_nonempty_forms(compiled)
    equivalence_edges = redundancy.group_equivalent_queries(forms).select(
        "query_id", "canonical_id"
    )
    overlap_edges = redundancy.build_overlap_edges(
        _match_canonical_queries(inputs, forms)
    )
    return redundancy.find_query_families(
        compiled, equivalence_edges.union(overlap_edges)
    )


def _match_canonical_queries(inputs: JobInputs, forms: DataFrame) -> DataFrame:
    return FormIndex(
        redundancy.select_canonical_queries(forms), inputs.tokenized()
    ).matches()
