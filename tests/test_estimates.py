"""Test the error bounds of approximate, sampled and forecast results against exact results."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests import made_up
from tests.comparison import get_expected_result, run_sql
from tests.helpers import create_df, collect_sorted
from wordweir.frames import with_columns
from wordweir.operators import documents, forecast, mining, records
from wordweir.operators.matching import FormIndex
from wordweir.plans import benchmarking, intake, query_activity
from wordweir.plans.inputs import JobInputs


def get_exact_result(name, data_dir):
    return get_expected_result(name, data_dir).to_pandas()


@pytest.fixture(scope="module")
def true_hits(small_dir):
    return (
        get_exact_result("query_hit_counts", small_dir).set_index("query_id").n_matches
    )


def test_top_bigrams_stay_within_error_bound_when_sketch_overflows(spark):
    rng = random.Random(0)
    lines = [[str(int(rng.paretovariate(0.4))) for _ in range(11)] for _ in range(3000)]
    counts = Counter(bigram for words in lines for bigram in zip(words, words[1:]))
    corpus = create_df(spark, "words array<string>", lines).repartition(4)
    estimates = {
        (r.w1, r.w2): r.n_estimate
        for r in mining.approx_top_bigrams(corpus, 10, 0.005).collect()
    }
    error_bound = counts.total() * 0.005
    assert len(counts) > 5000 and len(estimates) == 10
    assert all(
        abs(estimate - counts[bigram]) <= error_bound
        for bigram, estimate in estimates.items()
    )
    max_excluded_count = max(
        n for bigram, n in counts.items() if bigram not in estimates
    )
    assert (
        max_excluded_count
        <= min(counts[bigram] for bigram in estimates) + 2 * error_bound
    )


def test_top_bigrams_returns_k_rows_without_heavy_hitters(spark):
    corpus = spark.range(5000).selectExpr("array('word', string(id)) AS words")
    assert [
        row.n_estimate for row in mining.approx_top_bigrams(corpus, 10, 0.01).collect()
    ] == [1] * 10


def test_vocabulary_growth_is_within_five_percent(spark, small_dir):
    parsed = get_exact_result("parse_documents", small_dir)
    tokens = parsed.merge(get_exact_result("document_tokens", small_dir), how="left")
    result = sorted(intake.approx_vocabulary_growth(spark, small_dir).collect())
    vocabulary = set()
    for row, (_, hour_df) in zip(
        result, tokens.groupby(tokens.arrived_at.dt.floor("h")), strict=True
    ):
        vocabulary |= set(hour_df.token.dropna())
        assert row.n_documents == hour_df.msg_id.nunique()
        assert row.hour_tokens == pytest.approx(
            hour_df.token.nunique(), rel=0.05, abs=2
        )
        assert row.total_tokens == pytest.approx(len(vocabulary), rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_query_reach_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    keys = run_sql(
        "SELECT DISTINCT msg_id, msg_key FROM document_messages", data_dir
    ).to_pandas()
    matches = get_exact_result("live_matches", data_dir).merge(keys).groupby("query_id")
    result = (
        query_activity.approx_query_reach(spark, data_dir)
        .toPandas()
        .set_index("query_id")
    )
    assert result.n_matches.to_dict() == matches.size().to_dict()
    assert result.n_accounts.to_dict() == pytest.approx(
        matches.msg_key.nunique().to_dict(), rel=0.05
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_lag_percentiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    entries = run_sql(
        """SELECT DISTINCT entry_id, engine,
                  floor((epoch_us(handled_at) - epoch_us(arrived_at)) / 1000) AS lag
           FROM worker_log JOIN document_messages USING (msg_id)
           WHERE source_name ILIKE '%document%' AND source_name NOT ILIKE '%query%'""",
        data_dir,
    ).to_pandas()
    result = sorted(benchmarking.approx_lag_percentiles(spark, data_dir).collect())
    for row, (engine, lags) in zip(result, entries.groupby("engine").lag, strict=True):
        assert row[:3] == (engine, len(lags), lags.max())
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            assert value in set(lags)
            assert (
                (lags < value).mean() - 0.002
                <= quantile
                <= (lags <= value).mean() + 0.002
            )


def test_hit_estimates_from_ten_percent_sample_are_close_to_exact(
    spark, small_dir, true_hits
):
    result = (
        query_activity.estimate_query_hits(spark, small_dir)
        .toPandas()
        .set_index("query_id")
    )
    assert sorted(result.index) == sorted(true_hits.index)
    error = (result.n_estimate - true_hits).abs().reindex(true_hits.index)
    assert (result.n_estimate % 10 == 0).all() and (error[true_hits == 0] == 0).all()
    assert (error > 15 * np.sqrt(true_hits) + 20).sum() <= math.ceil(len(error) / 1000)
    assert (error <= 6 * np.sqrt(true_hits))[true_hits >= 50].mean() >= 0.5


def test_feed_sample_keeps_about_ten_percent_of_posts_per_file(spark, small_dir):
    lines = get_exact_result("read_json_lines", small_dir).merge(
        run_sql("FROM feed_lines", small_dir).to_pandas()
    )
    posts = lines[lines.status == "ok"]
    sample = intake.sample_feed(spark, small_dir).toPandas()
    assert sample.line_id.is_unique and len(sample.merge(posts)) == len(sample)
    for file_name, n in posts.file_name.value_counts().items():
        assert (
            abs((sample.file_name == file_name).sum() - n / 10)
            <= 1.5 * math.sqrt(n) + 2
        )


def test_sample_by_key_is_independent_of_order_and_duplicates(spark):
    ids = spark.range(2000)
    expected = collect_sorted(documents.sample_by_key(ids, "id", 10))
    assert (
        collect_sorted(
            documents.sample_by_key(ids.union(ids).repartition(7), "id", 10).distinct()
        )
        == expected
    )


def test_forecast_beats_scaled_count_baseline(spark, small_dir, true_hits):
    arrival_times = (
        get_exact_result("parse_documents", small_dir).set_index("msg_id").arrived_at
    )
    is_holdout = arrival_times >= arrival_times.max() - forecast.FORECAST_HORIZON
    matches = get_exact_result("match_all_terms", small_dir)
    result = (
        query_activity.forecast_query_hits(spark, small_dir)
        .toPandas()
        .set_index("query_id")
    )
    assert set(result.index) == set(
        get_exact_result("compile_clauses", small_dir).query_id
    )
    assert (result.n_before + result.n_after == true_hits[result.index]).all()
    holdout_hits = Counter(matches.query_id[matches.msg_id.map(is_holdout)])
    assert result.n_after.to_dict() == {
        query_id: holdout_hits[query_id] for query_id in result.index
    }

    def compute_msle(predicted):
        return ((np.log1p(predicted) - np.log1p(result.n_after)) ** 2).mean()

    assert (result.predicted >= 0).all()
    assert compute_msle(result.predicted) < compute_msle(
        result.n_before * is_holdout.sum() / (~is_holdout).sum()
    )


@pytest.mark.parametrize("hours", [1, 18])
def test_forecast_beats_baseline_across_split_ratios(spark, small_dir, hours):
    inputs = JobInputs(spark, small_dir)
    index = FormIndex(inputs.forms(), inputs.tokenized("arrived_at"))
    cutoff = records.time_before_latest(index.documents, timedelta(hours=hours))
    ratio_expr = f"count_if(arrived_at >= {cutoff}) / count_if(arrived_at < {cutoff})"
    result = forecast.forecast_hits(index, cutoff).toPandas()
    baseline = result.n_before * index.documents.selectExpr(ratio_expr).first()[0]
    log_actual = np.log1p(result.n_after)
    model_msle, baseline_msle = (
        ((np.log1p(x) - log_actual) ** 2).mean() for x in (result.predicted, baseline)
    )
    assert model_msle < baseline_msle * 0.999


def test_forecast_does_not_leak_text_from_after_cutoff(spark):
    rng = random.Random(0)
    words = [str(i) for i in range(20)]
    posts = [
        (hour, made_up.START + timedelta(hours=hour), rng.sample(words[: 5 + hour], 4))
        for hour in range(24)
    ]
    original_df = create_df(
        spark, "msg_id bigint, arrived_at timestamp, tokens array<string>", posts
    )
    queries = create_df(
        spark, "query_id string, form array<array<string>>", [(w, [[w]]) for w in words]
    )
    cutoff = records.time_before_latest(original_df, forecast.FORECAST_HORIZON)
    modified_df = with_columns(
        original_df, tokens=f"if(arrived_at < {cutoff}, tokens, array('19'))"
    )
    original_forecast, modified_forecast = (
        forecast.forecast_hits(FormIndex(queries, df), cutoff)
        for df in (original_df, modified_df)
    )
    assert collect_sorted(original_forecast) != collect_sorted(modified_forecast)
    assert collect_sorted(original_forecast.drop("n_after")) == collect_sorted(
        modified_forecast.drop("n_after")
    )
