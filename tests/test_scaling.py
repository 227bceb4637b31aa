"""Skew-handling strategies match their unoptimized equivalents, and query plans are scalable."""

import random
import re
from itertools import combinations

import pytest

from tests.helpers import create_df, sort_rows, collect_sorted
from wordweir.operators import presearch, query_reports, redundancy
from wordweir.operators.documents import parse_documents
from wordweir.operators.matching import FormIndex, match_all_terms, match_min_terms
from wordweir.plans import alerting, intake, term_search
from wordweir.scaling import ordering
from wordweir.scaling.joins import (
    MAX_BROADCAST_BYTES_CONF,
    ROWS_PER_SALT,
    lookup_join,
    measure,
    salted_join,
)
from wordweir.session import materialize, get_shared_dir
from wordweir.sources.tables import InputTables


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def create_skewed_df(spark, n_rows: int, id_column: str):
    """Create a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN id END"
    return spark.range(n_rows).selectExpr(f"{key_expr} AS key", f"id AS {id_column}")


def max_partition_share(df) -> float:
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(n for _, n in partition_counts) / sum(n for _, n in partition_counts)


@pytest.fixture
def eight_tasks(spark):
    """Return a session with AQE disabled, so that small shuffle partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(ROWS_PER_SALT, "20")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(crowded_spark, how):
    left = create_skewed_df(crowded_spark, 300, "a")
    right = create_skewed_df(crowded_spark, 90, "b")
    assert collect_sorted(salted_join(left, right, ["key"], how)) == collect_sorted(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("sizes", [(30_000, 3), (3, 30_000), (600, 600)])
def test_salted_join_distributes_hot_key_across_partitions(eight_tasks, sizes):
    left, right = (
        create_skewed_df(eight_tasks, n, name) for n, name in zip(sizes, "ab")
    )
    assert max_partition_share(salted_join(left, right, ["key"])) < 1 / 3


def test_running_aggregates_distribute_single_key_across_partitions(eight_tasks):
    df = eight_tasks.range(8000).selectExpr("id div 8000 AS key", "id")
    numbered_df = ordering.add_running_aggregates(
        df, ["key"], ["id"], n_before=("sum", "1")
    )
    assert max_partition_share(numbered_df.filter("n_before = id")) < 0.6


def test_lookup_join_broadcasts_only_below_size_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_CONF, "10000")
    df = create_skewed_df(session, 100, "a")
    small_lookup, large_lookup = (
        measure(
            session.range(100).selectExpr(
                "id AS key", f"array(repeat('x', {width})) AS v"
            )
        )
        for width in (1, 200)
    )
    assert "SortMergeJoin" not in get_explain_output(
        lookup_join(df, small_lookup, ["key"]), capsys
    )
    assert "SortMergeJoin" in get_explain_output(
        lookup_join(df, large_lookup, ["key"]), capsys
    )


def test_running_aggregates_match_window_functions(eight_tasks):
    df = (
        create_skewed_df(eight_tasks, 500, "id")
        .dropna()
        .selectExpr("*", "nullif(hash(id) % 4, 0) AS v")
    )
    aggregates = {f"v_{func}": (func, "v") for func in ("sum", "min", "max")}
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    window_exprs = [
        f"coalesce(sum(v) {window}, 0)",
        f"min(v) {window}",
        f"max(v) {window}",
    ]
    result_df = ordering.add_running_aggregates(df, ["key"], ["id"], **aggregates)
    assert collect_sorted(result_df) == collect_sorted(
        df.selectExpr("*", *window_exprs)
    )


@pytest.mark.parametrize("k", [5, 1500])
def test_top_ranks_across_partitions(eight_tasks, k):
    top_df = ordering.top(eight_tasks.range(2000), ["id % 10 DESC", "id"], k)
    expected_ids = sorted(range(2000), key=lambda n: (-(n % 10), n))[:k]
    assert collect_sorted(top_df) == sort_rows(zip(expected_ids, range(1, k + 1)))


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_token_in_every_query_and_document_generates_no_extra_candidates(
    request, session
):
    spark = request.getfixturevalue(session)
    documents = spark.range(1000).selectExpr(
        "id AS msg_id", "array('common', string(id)) AS tokens"
    )
    queries = spark.range(1000).selectExpr(
        "id", "array(array('common'), array(string(id))) AS form"
    )
    index = FormIndex(queries, documents)
    assert (
        presearch.generate_candidates(index.documents, index.probes, "msg_id").count()
        == 1000
    )
    assert collect_sorted(index.matches()) == sort_rows((i, i) for i in range(1000))


def test_batch_triggers_only_queries_whose_rare_tokens_it_contains(spark):
    terms = spark.range(100).selectExpr(
        "id", "array('common', 'rare-word-' || id) AS terms"
    )
    documents = create_df(
        spark, "tokens array<string>", [["common", "rare-word-7"], ["common"], None]
    )
    for triggers_expr, expected_ids in (
        (presearch.form_trigger_tokens("transform(terms, term -> array(term))"), [7]),
        (presearch.min_match_trigger_tokens("terms", "2"), [7]),
        (presearch.min_match_trigger_tokens("terms", "0"), list(range(100))),
    ):
        queries = terms.selectExpr("id", f"{triggers_expr} AS triggers")
        assert (
            sorted(
                row.id
                for row in presearch.filter_triggered_queries(
                    queries, documents
                ).collect()
            )
            == expected_ids
        )


def test_long_queries_match_long_documents_without_truncation(spark):
    words = [f"w{i}" for i in range(40_000)]
    documents = create_df(
        spark, "msg_id bigint, tokens array<string>", enumerate([words, words[:-1]])
    )
    terms = words[::-20]
    query_rows = [
        ("all", terms, len(terms)),
        ("any", [" ".join(terms)], 1),
        ("last", terms[:1], 1),
    ]
    queries = create_df(
        spark, "query_id string, terms array<string>, min_match int", query_rows
    )
    all_terms_matches = match_all_terms(documents, queries, []).select(
        "query_id", "msg_id"
    )
    assert collect_sorted(all_terms_matches) == [
        ("all", 0),
        ("any", 0),
        ("any", 1),
        ("last", 0),
    ]
    min_terms_matches = match_min_terms(documents, queries).select(
        "query_id", "msg_id", "n_hits"
    )
    assert collect_sorted(min_terms_matches) == [("all", 0, len(terms)), ("last", 0, 1)]


def test_overlapping_queries_match_brute_force_comparison(spark):
    rng = random.Random(0)
    base_samples = [
        rng.sample(range(1, 300), size) for size in (1, 2, 3, 5, 8, 30, 200)
    ]
    match_sets = [
        {0, *(n for n in rng.choice(base_samples) if rng.random() < 0.7)}
        for _ in range(120)
    ]
    matches = [
        (query_id, msg_id)
        for query_id, msg_ids in enumerate(match_sets)
        for msg_id in msg_ids
    ]
    result_df = redundancy.find_overlapping_queries(
        create_df(spark, "query_id int, msg_id bigint", matches)
    )
    assert collect_sorted(result_df.drop("jaccard")) == sort_rows(
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(match_sets), 2)
        if 2 * len(x & y) >= len(x | y)
    )


def test_query_families_are_connected_components_of_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(599)] + [(900, i) for i in range(600, 901)]
    result_df = redundancy.find_query_families(
        create_df(spark, "query_id int", range(902)),
        create_df(spark, "a int, b int", edges),
    )
    components = [range(600), range(600, 901), range(901, 902)]
    assert collect_sorted(result_df) == sort_rows(
        (i, ids[0], len(ids)) for ids in components for i in ids
    )


def test_matching_against_small_registry_avoids_shuffle(spark, odd_dir, capsys):
    plan = get_explain_output(term_search.match_all_terms(spark, odd_dir), capsys)
    assert not re.search(
        r"(?<!Broadcast)Exchange (hash|range)|Cartesian|NestedLoop|Python", plan
    )


def test_payload_is_parsed_once_and_columns_are_pruned(spark, odd_dir, capsys):
    plan = get_explain_output(intake.analyze_documents(spark, odd_dir), capsys)
    assert plan.count("parseJson") == 1
    assert "ReadSchema: struct<msg_id:bigint,payload:string>" in plan


def test_only_redelivered_records_are_shuffled_with_their_text(spark, odd_dir, capsys):
    records = InputTables(spark, odd_dir).read("document_messages")
    repartitioned_df = materialize(records.repartition(8))
    plan = get_explain_output(parse_documents(repartitioned_df), capsys)
    unique_plan, redelivered_plan = plan.split("Exchange hashpartitioning")
    assert (
        "Filter NOT (((_words" in unique_plan and "Filter (((_words" in redelivered_plan
    )


def test_backfill_generates_no_candidates_from_other_hours(spark, monkeypatch):
    hours = spark.range(100).selectExpr("id", "timestamp_seconds(id * 3600) AS moment")
    posts = hours.selectExpr(
        "id AS msg_id", "moment AS arrived_at", "array('a') AS tokens"
    )
    forms = hours.filter("id = 50").selectExpr(
        "moment AS registered_at", "array(array('a')) form"
    )
    monkeypatch.setattr(query_reports, "IS_LIVE", "false")
    assert collect_sorted(
        query_reports.find_backfill_matches(posts, forms).select("msg_id")
    ) == [(50,)]


def test_top_k_by_count_handles_ties_at_cutoff(eight_tasks):
    counts = eight_tasks.range(2000).selectExpr("id", "id % 10 AS n")
    top_df = ordering.top_k_by_count(counts, "n", ["id"], 1500)
    expected_ids = sorted(range(2000), key=lambda n: (-(n % 10), n))[:1500]
    assert collect_sorted(top_df.drop("n")) == sort_rows(
        zip(expected_ids, range(1, 1501))
    )


def test_inboxes_are_limited_before_shuffle_without_text_column(
    spark, odd_dir, capsys, monkeypatch
):
    measured_dfs = []
    monkeypatch.setattr(
        alerting, "measure", lambda df: measured_dfs.append(df) or measure(df)
    )
    alerting.fetch_inboxes(spark, odd_dir)
    (plan,) = (get_explain_output(pages, capsys) for pages in measured_dfs)
    assert re.search(r"WindowGroupLimit.*Partial", plan) and "text#" not in plan


def test_materialize_checkpoints_to_shared_dir_once(spark):
    materialized_df = materialize(spark.range(3))
    assert materialize(materialized_df) is materialized_df
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
