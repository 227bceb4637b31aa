"""Joins with tables too large to broadcast give the same results and shuffle little other data.

All posts, queries and profiles in these tests are synthetic.
"""

import random
from itertools import combinations

import pyarrow.parquet as pq

from tests.comparison import assert_same_rows, get_expected_result
from tests.helpers import create_df, sort_rows, collect_sorted
from tests.test_batch_costs import at, spy_on
from wordweir.operators import (
    alerts,
    matching,
    presearch,
    query_reports,
    redundancy,
)
from wordweir.plans import query_activity
from wordweir.scaling import joins
from wordweir.streaming import counters

N_POSTS, N_RARE = 1000, 100
# The first query matches every post; each of the others matches exactly one.
TERMS = [["tea"], *(["tea", f"rare{i}"] for i in range(1, N_RARE + 1))]
MATCHES = [*((0, i) for i in range(N_POSTS)), *((i, i) for i in range(1, N_RARE + 1))]


def session_with_size_limit(spark, max_broadcast_bytes: int):
    session = spark.newSession()
    session.conf.set(joins.MAX_BROADCAST_BYTES_CONF, str(max_broadcast_bytes))
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def create_posts_df(spark):
    return spark.range(N_POSTS).selectExpr(
        "id AS msg_id", "array('tea', 'rare' || id) AS tokens"
    )


def queries(spark):
    rows = [(query_id, terms, len(terms)) for query_id, terms in enumerate(TERMS)]
    return create_df(spark, "query_id int, terms array<string>, min_match int", rows)


def published(spark):
    rows = [(f"query{i}", i, at(1), "tea") for i in range(N_POSTS)]
    return create_df(
        spark, "query_id string, msg_id bigint, arrived_at timestamp, text string", rows
    )


def test_broad_query_in_large_registry_shuffles_no_candidates(spark, monkeypatch):
    spark = session_with_size_limit(spark, 1000)
    pair_calls = spy_on(monkeypatch, presearch, "complete_pairs")
    result_df = matching.match_min_terms(create_posts_df(spark), queries(spark))
    expected = sort_rows(
        (query_id, msg_id, len(TERMS[query_id])) for query_id, msg_id in MATCHES
    )
    assert collect_sorted(result_df.select("query_id", "msg_id", "n_hits")) == expected
    assert [ids.count() for ids, *_ in pair_calls] == [N_RARE]


def test_token_sequence_is_not_shuffled_with_each_match(spark, monkeypatch):
    spark = session_with_size_limit(spark, 0)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    epoch = "timestamp_seconds(0)"
    documents = create_posts_df(spark).selectExpr(
        "*", "tokens AS sequence", f"{epoch} AS arrived_at"
    )
    registry = queries(spark).selectExpr("*", f"{epoch} AS registered_at")
    result_df = matching.find_live_hit_positions(documents, registry, [])
    assert collect_sorted(
        result_df.select("query_id", "msg_id", "pos", "token")
    ) == sort_rows(
        (query_id, msg_id, *hit)
        for query_id, msg_id in MATCHES
        for hit in enumerate(TERMS[query_id])
    )
    assert join_calls and not any("sequence" in df.columns for df, *_ in join_calls)


def test_matches_without_subscribers_are_not_shuffled(spark, monkeypatch):
    spark = session_with_size_limit(spark, 0)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    schema = "query_id string, started_at timestamp, ended_at timestamp"
    periods = create_df(
        spark, schema, [("query1", at(0), None), ("query2", at(0), at(2))]
    )
    delivered_df = alerts.join_active_periods(published(spark), periods)
    assert collect_sorted(delivered_df.select("msg_id")) == [(1,), (2,)]
    assert join_calls[0][0].count() < 20


def test_overlaps_are_counted_without_shuffling_string_ids(spark, monkeypatch):
    spark = session_with_size_limit(spark, 2500)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    match_sets = {f"{i:032}": set(range(3 * i, 3 * i + 20)) for i in range(40)}
    matches = [
        (query_id, msg_id)
        for query_id, msg_ids in match_sets.items()
        for msg_id in msg_ids
    ]
    result_df = redundancy.find_overlapping_queries(
        create_df(spark, "query_id string, msg_id bigint", matches)
    )
    assert collect_sorted(result_df.drop("jaccard")) == sort_rows(
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(match_sets.items(), 2)
        if 2 * len(x & y) >= len(x | y)
    )
    assert join_calls and not any(
        "string" in dict(df.dtypes).values() for df, *_ in join_calls
    )


def test_overlap_edges_avoid_shuffle_join_for_few_queries_with_many_matches(
    spark, monkeypatch
):
    spark = session_with_size_limit(spark, 1000)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    matches = spark.range(3000).selectExpr("id % 3 AS query_id", "id div 3 AS msg_id")
    assert collect_sorted(redundancy.build_overlap_edges(matches)) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    assert not join_calls


def test_candidates_of_common_anchor_are_counted_without_shuffle(spark, monkeypatch):
    spark = session_with_size_limit(spark, 12_000)
    pair_calls = spy_on(monkeypatch, presearch, "complete_pairs")
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    report = query_reports.compute_presearch_precision(
        create_posts_df(spark), queries(spark), []
    )
    rare_query_rows = ((query_id, 1, 1, 1.0) for query_id in range(1, N_RARE + 1))
    assert collect_sorted(report) == sort_rows(
        [(0, N_POSTS, N_POSTS, 1.0), *rare_query_rows]
    )
    assert [ids.count() for ids, *_ in pair_calls] == [2 * N_RARE]
    assert not any("is_whole" in df.columns for df, *_ in join_calls)


def test_highlight_does_not_shuffle_texts_without_lookup_match(spark, monkeypatch):
    spark = session_with_size_limit(spark, 0)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    lookup = create_df(spark, "query_id string, query_text string", [("query1", "tea")])
    highlighted_df = alerts.highlight(published(spark), lookup)
    assert collect_sorted(highlighted_df.select("msg_id", "n_marks")) == [(1, 1)]
    assert join_calls[0][0].count() < 20


def test_rules_are_compared_without_string_ids_on_matches(spark, odd_dir, monkeypatch):
    compare_calls = spy_on(monkeypatch, query_reports, "compare_rules")
    report = query_activity.compare_match_rules(spark, odd_dir)
    assert_same_rows(report, get_expected_result("compare_match_rules", odd_dir))
    assert not any(
        "string" in dict(matches.dtypes).values() for matches in compare_calls[0][1:3]
    )


def test_new_matches_avoid_shuffle_join_when_few_were_already_counted(
    spark, tmp_path, monkeypatch
):
    spark = session_with_size_limit(spark, 5000)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    counter = counters.HourlyMatchCounter(spark, str(tmp_path), [])
    publish = counter.search.matches.append_and_read
    monkeypatch.setattr(
        counter.search, "process", lambda batch_id, _, df: publish(df, batch_id)
    )
    schema = "channel string, msg_id bigint, arrived_at timestamp, doc_id string, text string"
    for batch_id, post_ids in enumerate([range(1000), range(995, 1995)]):
        rows = [
            ("tea", 2000 * batch_id + i, at(1), f"post{i}", "tea") for i in post_ids
        ]
        counter.process(batch_id, None, create_df(spark, schema, rows))
    assert collect_sorted(counter.report().select("n_matches", "n_distinct")) == [
        (2000, 1995)
    ]
    assert not join_calls
