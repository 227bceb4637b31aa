"""Batch and streaming reverse search jobs for term queries and watch phrases."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import aggregate_by
from wordweir.operators import matching, query_reports
from wordweir.plans.inputs import JobInputs
from wordweir.sources import file_jobs
from wordweir.streaming import replay
from wordweir.streaming.search import AllTermsSearch, MinTermsSearch


def match_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all documents against all queries, requiring every query term.

    ``is_live`` flags the matches that the service would publish: those whose query was registered
    before the document arrived.
    """
    matches = JobInputs(spark, data_dir).matches()
    return matches.selectExpr("query_id", "msg_id", f"{matching.IS_LIVE} AS is_live")


def match_min_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all documents against all queries, requiring at least ``min_match`` raw terms."""
    inputs = JobInputs(spark, data_dir)
    registry = inputs.registry("min_match", "registered_at")
    matches = matching.match_min_terms(
        inputs.tokenized("arrived_at"), registry, ["arrived_at"]
    )
    return matches.selectExpr(
        "query_id", "msg_id", "n_hits", f"{matching.IS_LIVE} AS is_live"
    )


def match_any_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents against the watch phrases, requiring at least one word of the phrase."""
    inputs = JobInputs(spark, data_dir)
    return matching.match_any_word(inputs.tokenized(), inputs.read("watch_phrases"))


def percolate_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the feed files against the watch phrases and report each line's first match."""
    inputs = JobInputs(spark, data_dir)
    return file_jobs.percolate(
        inputs.read_texts("feed_lines"), inputs.read("watch_phrases"), inputs.output
    )


def match_hit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the matching tokens for each published match."""
    inputs = JobInputs(spark, data_dir)
    return matching.find_live_hit_positions(
        inputs.sequenced("arrived_at"),
        inputs.registry("registered_at"),
        inputs.analyzer_stop_words,
    )


def backfill_new_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each query's matches from the hour before it was registered."""
    inputs = JobInputs(spark, data_dir)
    documents = inputs.tokenized("arrived_at")
    forms = inputs.forms("registered_at")
    return query_reports.find_backfill_matches(documents, forms).select(
        "query_id", "msg_id", "age_ms"
    )


def stream_search_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main search service over both topics and return all published matches."""
    inputs = JobInputs(spark, data_dir)
    search = AllTermsSearch(spark, inputs.output, inputs.analyzer_stop_words)
    search.run(*inputs.topics(), checkpoint=inputs.checkpoint)
    return search.matches.read().select("channel", "msg_id", "doc_id", "text")


def stream_search_min_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minimum-match service over both topics; each match carries its raw document."""
    inputs = JobInputs(spark, data_dir)
    search = MinTermsSearch(spark, inputs.output)
    search.run(*inputs.topics(), checkpoint=inputs.checkpoint)
    return search.matches.read().select("channel", "msg_id", "text", "payload")


def replay_file_through_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed files against all queries in batches and count the matches per query."""
    inputs = JobInputs(spark, data_dir)
    lines = inputs.read("feed_lines")
    batch_size = inputs.batch_size("feed_lines")
    matches = replay.replay_through_search(
        lines,
        inputs.registry(),
        inputs.analyzer_stop_words,
        inputs.workspace,
        batch_size,
    )
    return aggregate_by(
        matches, ["query_id"], n_matches="count(*)", n_files="count(DISTINCT file_name)"
    )


def replay_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a cold restart from the topics' last hour and report lost queries and matches."""
    inputs = JobInputs(spark, data_dir)
    return replay.cold_restart(
        inputs.read("query_messages"),
        inputs.read("document_messages"),
        inputs.analyzer_stop_words,
        inputs.output,
    )
