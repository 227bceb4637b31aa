"""Replay of captured lines and retained topic records through the matcher."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import repartition_small_input
from wordweir.operators.documents import (
    classify_lines,
    filter_with_text,
    parse_documents,
    tokenized,
)
from wordweir.operators.matching import IS_LIVE, FormIndex, match_all_terms
from wordweir.operators.queries import REGISTRY_SCHEMA, build_registry, compile_forms
from wordweir.operators.query_reports import aggregate_per_query
from wordweir.operators.records import RETENTION, time_before_latest
from wordweir.session import materialize
from wordweir.sources.stored import BatchTable, SnapshotTable
from wordweir.sources.tables import stream_parquet
from wordweir.streaming.service import Service

# Split a batch into files for parallel reads only if each file gets at least this many rows.
_MIN_ROWS_PER_FILE = 50_000


def create_rate_limited_stream(
    df: DataFrame, folder: str, batch_size: int
) -> DataFrame:
    """Stream a static DataFrame in micro-batches of at most ``batch_size`` rows.

    The rows are staged as files under ``folder`` once. A restart reuses those files and keeps
    their original batch size.
    """
    spark = df.sparkSession
    schema = df.schema.toNullable().toDDL()
    n_files = max(
        min(batch_size // _MIN_ROWS_PER_FILE, spark.sparkContext.defaultParallelism), 1
    )
    table = BatchTable(spark, folder, schema, maxRecordsPerFile=batch_size // n_files)
    staged = table.append(df, 0, label=str(n_files))
    return stream_parquet(spark, folder, schema, files_per_batch=int(staged.label))


class LineSearch(Service):
    """Matches a stream of captured lines against a preloaded query set."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        queries: DataFrame,
        stop_words: Collection[str],
    ):
        super().__init__(spark, output)
        schema = "query_id string, line_id bigint, file_name string"
        self.matches = BatchTable(spark, output, schema)
        self._forms = materialize(
            compile_forms(queries.select("query_id", "terms"), stop_words)
        )

    def process(self, batch_id: int, lines: DataFrame) -> None:
        documents = tokenized(
            filter_with_text(classify_lines(repartition_small_input(lines))),
            "line_id",
            "file_name",
        )
        matches = FormIndex(self._forms, documents, "line_id").matches(["file_name"])
        self.matches.append(matches, batch_id)


def replay_through_search(
    lines: DataFrame,
    queries: DataFrame,
    stop_words: Collection[str],
    folder: str,
    batch_size: int,
    delay: str | None = None,
) -> DataFrame:
    """Stream ``lines`` through the matcher, at most one batch per ``delay``, and return matches.

    Calling this again with the same ``folder`` resumes an interrupted replay.
    """
    search = LineSearch(lines.sparkSession, f"{folder}/matches", queries, stop_words)
    source = create_rate_limited_stream(lines, f"{folder}/input", batch_size)
    return search.run(
        source, checkpoint=f"{folder}/checkpoint", interval=delay
    ).matches.read()


def cold_restart(
    query_records: DataFrame,
    document_records: DataFrame,
    stop_words: Collection[str],
    output: str,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Rebuild the service from retained topic records only, and report the data loss per query.

    The rebuilt registry and the replayed matches are written under ``output``. ``n_missed``
    counts the retained documents that only an uninterrupted run would publish.
    """
    spark = query_records.sparkSession
    retention_cutoff = time_before_latest(
        query_records.union(document_records), retention
    )
    is_retained = f"arrived_at > {retention_cutoff}"
    is_replayed = "(reregistered_at <= arrived_at) IS TRUE"

    rebuilt_registry = SnapshotTable(
        spark, f"{output}/registry", REGISTRY_SCHEMA
    ).replace(build_registry(query_records.filter(is_retained)))
    recovered_queries = rebuilt_registry.selectExpr(
        "query_id", "registered_at AS reregistered_at"
    )
    all_queries = build_registry(query_records).select(
        "query_id", "terms", "registered_at"
    )
    queries = materialize(all_queries.join(recovered_queries, "query_id", "left"))
    retained = parse_documents(
        document_records.filter(is_retained), "arrived_at", "doc_id"
    )
    documents = tokenized(retained, "*")
    keep_columns = retained.drop("msg_id").columns
    live_matches = materialize(
        match_all_terms(documents, queries, stop_words, keep_columns).filter(IS_LIVE)
    )
    schema = "channel string, msg_id bigint, doc_id string, text string"
    SnapshotTable(spark, f"{output}/matches", schema).replace(
        live_matches.filter(is_replayed).withColumnRenamed("query_id", "channel")
    )
    return aggregate_per_query(
        queries.selectExpr(
            "query_id", "reregistered_at IS NOT NULL AS survived", "reregistered_at"
        ),
        live_matches,
        n_replayed=f"count_if({is_replayed})",
        n_missed=f"count_if(NOT {is_replayed})",
    )
