from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    count_rows,
    reference_components,
    generate_words,
    table,
    reference_split_words,
)
from wordweir.llm.near_duplicates import MinHash
from wordweir.llm.sketching import compute_sketches

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_duplicate_groups(documents, width):
    def extract_shingles(text):
        words = reference_split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[start : start + width]) for start in starts} - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in documents]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(eligible, 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)]
    components = reference_components({doc_id for doc_id, _ in documents}, edges)
    return Counter(
        (i, len(shingles), components[i], components[i] == i)
        for i, shingles in shingle_sets
    )


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return words


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketch_agreement_estimates_jaccard_similarity(size):
    rng, n_pairs = np.random.default_rng(size), 200
    supersets = rng.integers(2**63, size=(n_pairs, size), dtype=np.uint64)
    left, right = (
        compute_sketches(sets.ravel(), np.arange(n_pairs + 1) * sets.shape[1], 160)
        for sets in (supersets, supersets[:, : size * 4 // 5])
    )
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() < 1.15 * np.sqrt(0.8 * 0.2 / 160)
    assert (left == right).reshape(n_pairs, 32, 5).all(axis=2).any(axis=1).all()


def test_singleton_set_fills_every_sketch_coordinate():
    first, second = compute_sketches(np.array([1, 2], np.uint64), np.arange(3), 160)
    assert (first != second).all()


def test_groups_match_brute_force_on_edge_cases(docs, documents):
    assert count_rows(
        MinHash(width=4).group(docs), *COLUMNS
    ) == reference_duplicate_groups(documents, 4)


def test_groups_match_brute_force_with_skewed_buckets(crowded_spark):
    rng = Random(1)
    base = generate_words(1, 120)
    passage = generate_words(2, 150)
    texts = [apply_random_edits(base, rng, rng.randint(1, 5)) for _ in range(60)]
    texts += [passage + generate_words(10 + i, rng.randint(10, 50)) for i in range(40)]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], rng, 3))
    documents = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    expected = reference_duplicate_groups(documents, 4)
    assert 10 < sum(kept for *_, kept in expected) < len(documents) - 30

    # Each slice holds about three shingle sets, so most edges cross slice boundaries.
    actual = MinHash(width=4, slice_weight=7000).group(table(crowded_spark, documents))
    assert count_rows(actual, *COLUMNS) == expected


def test_large_group_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    rng, base = Random(2), generate_words(1, 200)
    documents = [
        (i, " ".join([*apply_random_edits(base, rng, 1), f"own{i}"]))
        for i in range(400)
    ]
    candidate_counts = []
    original_verified = MinHash._verified

    def spy_verified(self, candidates, full_sets):
        candidate_counts.append(candidates.rows.count())
        return original_verified(self, candidates, full_sets)

    monkeypatch.setattr(MinHash, "_verified", spy_verified)
    groups = MinHash(slice_weight=20_000).group(table(spark, documents))
    assert count_rows(groups, "component_id") == {(0,): 400}
    assert sum(candidate_counts) < 3 * 400


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(docs, documents):
    kept_ids = {
        doc_id
        for doc_id, _, _, kept in reference_duplicate_groups(documents, 5)
        if kept
    }
    deduplicated = MinHash().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert count_rows(deduplicated, "doc_id", "text") == Counter(
        {row for row in documents if row[0] in kept_ids}
    )


def test_empty_input_returns_no_groups(no_docs):
    assert MinHash().group(no_docs).collect() == []
