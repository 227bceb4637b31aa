"""Batch jobs that write reports, query files and samples from captured feed lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import with_columns
from wordweir.operators import documents, mining
from wordweir.operators.matching import match_first_phrase
from wordweir.session import materialize
from wordweir.sources.lines import read_lines
from wordweir.sources.stored import SnapshotTable

_LINE_ORIGIN_SCHEMA = "line_id bigint, file_name string, line_no bigint"


def read_posts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse captured lines into ``status`` and ``text`` columns and materialize the result.

    Lines that are not JSON objects are reported by file name and line number in
    ``output_dir/malformed``.
    """
    classified = materialize(documents.classify_lines(lines).drop("line_text"))
    malformed_table = SnapshotTable(
        lines.sparkSession, f"{output_dir}/malformed", _LINE_ORIGIN_SCHEMA
    )
    malformed_table.replace(classified.filter("status = 'bad_json'"))
    return classified


def percolate(lines: DataFrame, phrases: DataFrame, output_dir: str) -> DataFrame:
    """Write ``line:phrase:text`` for each post's first matching phrase to ``output_dir/report``."""
    posts = read_posts(lines, output_dir)
    first_matches = match_first_phrase(
        documents.tokenized(posts, "line_id"), phrases, "line_id"
    )
    report_df = with_columns(
        posts.join(first_matches, "line_id"),
        report="concat_ws(':', line_no, phrase, text)",
    )
    schema = f"{_LINE_ORIGIN_SCHEMA}, phrase_no bigint, report string"
    return SnapshotTable(lines.sparkSession, f"{output_dir}/report", schema).replace(
        report_df
    )


def mine_query_file(
    lines: DataFrame, stop_words: Collection[str], output_dir: str, n_queries: int
) -> DataFrame:
    """Mine queries from posts and write them in rank order to the query file in ``output_dir``."""
    corpus = mining.tokenize_corpus(read_posts(lines, output_dir), stop_words)
    queries = materialize(mining.mine_queries(corpus, n_queries))
    _get_query_table(lines.sparkSession, output_dir).replace(queries.orderBy("rank_no"))
    return queries


def read_query_file(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest mined query file in ``output_dir`` as ``rank_no, payload``."""
    lines = read_lines(spark, _get_query_table(spark, output_dir).folder(), first_id=1)
    return lines.selectExpr("int(line_id) AS rank_no", "line_text AS payload")


def sample_posts(
    lines: DataFrame, output_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample of posts as JSON Lines, for replay in demos and benchmarks."""
    classified = documents.classify_lines(
        documents.sample_by_key(lines, "line_id", one_in, seed)
    )
    sample = materialize(documents.filter_with_text(classified).select(*lines.columns))
    SnapshotTable(lines.sparkSession, output_dir, "line_text string", "text").replace(
        sample
    )
    return sample


def _get_query_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output_dir}/queries", "payload string", "text")
