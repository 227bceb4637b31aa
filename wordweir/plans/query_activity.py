"""Jobs that report on registered queries: match counts, cost, reach and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.operators import (
    documents,
    estimates,
    forecast,
    matching,
    query_reports,
    records,
)
from wordweir.operators.presearch import materialize_search_inputs
from wordweir.plans.inputs import JobInputs
from wordweir.session import run_concurrently
from wordweir.streaming.counters import HourlyMatchCounter

SAMPLE_ONE_IN = 10


def presearch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate documents that each query's anchors select, and how many match."""
    inputs = JobInputs(spark, data_dir)
    return query_reports.compute_presearch_precision(
        inputs.tokenized(), inputs.registry(), inputs.analyzer_stop_words
    )


def compare_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: how its results differ between the all-terms and the minimum-match rule."""
    inputs = JobInputs(spark, data_dir)
    numbered_queries = inputs.registry("min_match").selectExpr(
        "*", "monotonically_increasing_id() AS no"
    )
    tokenized, registry = materialize_search_inputs(
        inputs.tokenized(), numbered_queries
    )
    queries = registry.rows.drop("query_id")
    all_terms_matches, min_terms_matches = run_concurrently(
        spark,
        lambda: matching.match_all_terms(
            tokenized, queries, inputs.analyzer_stop_words
        ),
        lambda: matching.match_min_terms(tokenized, queries),
    )
    return query_reports.compare_rules(
        registry.rows, all_terms_matches, min_terms_matches, "no"
    )


def silent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queries with no published matches, each with the reason."""
    inputs = JobInputs(spark, data_dir)
    return query_reports.find_silent_queries(
        inputs.tokenized("arrived_at"),
        inputs.registry("registered_at"),
        inputs.analyzer_stop_words,
    )


def stream_hourly_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main search service and report each query's hourly match counts and deltas."""
    inputs = JobInputs(spark, data_dir)
    counter = HourlyMatchCounter(spark, inputs.output, inputs.analyzer_stop_words)
    return counter.run(*inputs.topics(), checkpoint=inputs.checkpoint).report()


def approx_query_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per query, to distinguish broad interest from one noisy account."""
    matches = JobInputs(spark, data_dir).matches("msg_key")
    return estimates.estimate_query_reach(matches.filter(matching.IS_LIVE))


def estimate_query_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match counts from a 10% document sample, to detect high-volume queries cheaply."""
    inputs = JobInputs(spark, data_dir)
    sampled_messages = documents.sample_by_key(
        inputs.read("document_messages"), "msg_id", SAMPLE_ONE_IN
    )
    sampled_docs = documents.tokenized(
        documents.parse_documents(sampled_messages), "msg_id"
    )
    counts = query_reports.count_hits(
        sampled_docs, inputs.registry(), inputs.analyzer_stop_words
    )
    return counts.selectExpr("query_id", f"n_documents * {SAMPLE_ONE_IN} AS n_estimate")


def forecast_query_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each query's match count for the last six hours from earlier traffic."""
    inputs = JobInputs(spark, data_dir)
    index = matching.FormIndex(inputs.forms(), inputs.tokenized("arrived_at"))
    cutoff = records.time_before_latest(index.documents, forecast.FORECAST_HORIZON)
    return forecast.forecast_hits(index, cutoff)
