"""Test that query sets too large to broadcast use excerpts to avoid shuffling full documents.

All posts and queries are synthetic.
"""

import random

import pytest

from tests.helpers import create_df, sort_rows, collect_sorted
from tests.test_batch_costs import at, spy_on
from tests.test_shuffle_costs import session_with_size_limit
from wordweir.operators import matching, presearch
from wordweir.scaling import joins

N_POSTS = 200
FILLER = [f"filler{i}" for i in range(30)]
# The first post is too long for an excerpt.
POSTS = [
    ["tea", *FILLER * (1 if i else 9), f"rare{i}", "jam", "tea"] for i in range(N_POSTS)
]


@pytest.fixture
def fetches(monkeypatch) -> list[tuple]:
    return spy_on(monkeypatch, presearch, "_asked_for")


def get_fetched_ids(fetch_calls: list[tuple]) -> set[int]:
    """Return the IDs of documents whose full token arrays were shuffled."""
    requested_ids = (
        ids
        for documents, ids, _ in fetch_calls
        if {"tokens", "sequence"} & {*documents.columns}
    )
    return {
        row.msg_id
        for ids in requested_ids
        for row in ids.rows.select("msg_id").collect()
    }


def test_finds_hit_positions_without_shuffling_short_documents(spark, fetches):
    spark = session_with_size_limit(spark, 0)
    schema = "msg_id bigint, arrived_at timestamp, sequence array<string>"
    posts = create_df(
        spark, schema, [(i, at(1), words) for i, words in enumerate(POSTS)]
    )
    query_rows = [
        (i, at(0), ["tea", f"rare{i // 2}" + i % 2 * " jam"])
        for i in range(2 * N_POSTS)
    ]
    queries = create_df(
        spark, "query_id int, registered_at timestamp, terms array<string>", query_rows
    )
    documents = posts.selectExpr("*", "array_distinct(sequence) AS tokens")
    assert collect_sorted(
        matching.find_live_hit_positions(documents, queries, [])
    ) == sort_rows(
        (query_id, query_id // 2, pos, token, token != "jam")
        for query_id, _, terms in query_rows
        for pos, token in enumerate(POSTS[query_id // 2])
        if token in " ".join(terms).split()
    )
    assert (
        0 in get_fetched_ids(fetches) and len(get_fetched_ids(fetches)) < N_POSTS / 10
    )


def test_min_match_emits_each_match_once_across_excerpts_and_full_documents(
    spark, fetches
):
    spark = session_with_size_limit(spark, 0)
    rng = random.Random(0)
    token_lists, query_specs = [], []
    for i in range(N_POSTS):
        words = [f"word{i}x{pos}" for pos in range(200 if i == 0 else 14)]
        token_lists.append(words)
        query_specs.append(
            (rng.choices(words, k=12 if i == 1 else 3), rng.randint(1, 3))
        )
        # Pair one anchor with enough words that its excerpt is too long, unlike the other anchors'.
        if i < 20:
            query_specs += [([words[i % 14], word], 1) for word in words[:14]]
    documents = create_df(
        spark, "msg_id bigint, tokens array<string>", enumerate(token_lists)
    )
    query_rows = [(i, *spec) for i, spec in enumerate(query_specs)]
    queries = create_df(spark, "no int, terms array<string>, min_match int", query_rows)
    matches = matching.match_min_terms(documents, queries)
    assert collect_sorted(matches.select("no", "msg_id", "n_hits")) == sort_rows(
        (query_no, msg_id, len(terms))
        for query_no, terms, _ in query_rows
        for msg_id, words in enumerate(token_lists)
        if terms[0] in words
    )
    assert (
        set(range(20)) <= get_fetched_ids(fetches)
        and len(get_fetched_ids(fetches)) < N_POSTS / 5
    )


def test_long_document_fetches_only_its_candidate_queries_by_numeric_id(
    spark, monkeypatch
):
    spark = session_with_size_limit(spark, 0)
    salted_join_calls = spy_on(monkeypatch, joins, "salted_join")
    token_lists = [
        [f"w{i}x{pos}" for pos in range(2 if i else 200)] for i in range(N_POSTS)
    ]
    documents = create_df(
        spark, "msg_id bigint, tokens array<string>", enumerate(token_lists)
    )
    query_rows = [(i, token_lists[i // 2][:2], 2) for i in range(2 * N_POSTS)]
    queries = create_df(spark, "no int, terms array<string>, min_match int", query_rows)
    matches = matching.match_min_terms(documents, queries).select(
        "no", "msg_id", "n_hits"
    )
    assert collect_sorted(matches) == sort_rows(
        (i, i // 2, 2) for i in range(2 * N_POSTS)
    )
    (forms,) = (right for _, right, *_ in salted_join_calls if "seen" in right.columns)
    assert (
        0 < forms.count() < N_POSTS / 10 and dict(forms.dtypes)["form_id"] == "bigint"
    )
