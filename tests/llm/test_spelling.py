"""Test spelling groups against an all-pairs word comparison. The misspellings are synthetic."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from tests.helpers import create_df
from tests.llm.corpus import count_rows, table
from wordweir.llm.spelling import group_spellings, extract_words, with_trie_nodes


def extract_letter_runs(text: str | None) -> list[str]:
    return [
        x.encode().lower().decode()
        for x in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def is_within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    first_diff = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return a[first_diff + (len(a) >= len(b)) :] == b[first_diff + (len(b) >= len(a)) :]


def reference_corrections(
    counts: Counter, min_length=6, min_count=5, ratio=5
) -> Counter:
    vocab = {
        word: count
        for word, count in counts.items()
        if len(word) >= min_length and count >= min_count
    }
    neighbors = {
        word: [other for other in vocab if is_within_one_edit(word, other)]
        for word in vocab
    }
    best = {
        word: min(
            neighbors[word], key=lambda other: (-vocab[other], other), default=None
        )
        for word in vocab
    }
    corrections = {
        word: x if x and vocab[x] >= ratio * vocab[word] else None
        for word, x in best.items()
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return Counter(
        (
            x,
            corrections[x],
            find_root(x),
            vocab[x],
            len(neighbors[x]),
            vocab.get(corrections[x]),
        )
        for x in vocab
    )


@pytest.fixture
def many_blocks(crowded_spark):
    """Return a session that splits even a small vocabulary into many partitions and Arrow batches."""
    session = crowded_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_prefixes_map_one_to_one_to_trie_nodes_across_partitions(many_blocks):
    words = [
        "".join(letters) for size in range(6) for letters in product("a𝒳", repeat=size)
    ]
    words += [f"a-long-shared-stem-{i}" for i in range(150)] + words[:9]
    rows = with_trie_nodes(
        create_df(many_blocks, "word string", words), "word", "nodes"
    ).collect()
    prefix_nodes = {
        (row.word[:size], node) for row in rows for size, node in enumerate(row.nodes)
    }
    prefixes = {word[:size] for word in words for size in range(len(word) + 1)}
    assert len(prefix_nodes) == len(prefixes) == len({node for _, node in prefix_nodes})
    assert len({node >> 40 for _, node in prefix_nodes}) > 5


def test_handles_dense_vocabulary_with_ties_chains_and_repeated_letters(many_blocks):
    rng = Random(0)
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("aé𝒳", repeat=size)
    ]
    counts = Counter(
        {x: rng.choice([1, 2, 2, 4, 8, 16, 64]) for x in rng.sample(words, 500)}
    )
    occurrences = create_df(many_blocks, "word string", [*counts.elements(), None, ""])
    expected = reference_corrections(counts, 1, 2, 2)
    assert count_rows(group_spellings(occurrences, 1, 2, 2), "*") == expected
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)


def test_handles_edge_cases_and_very_long_words(spark, documents):
    long_word = "ab" * 15_000
    injected_counts = {
        "SPELLING": 125,
        "speling": 25,
        "spelng": 5,
        "spelin": 4,
        "École×s": 5,
        "école×s": 25,
    }
    injected_counts |= {
        long_word: 25,
        long_word[:999] + long_word[1000:]: 5,
        "short": 99,
        "shorts": 5,
    }
    rows = [
        *documents,
        *((None, "Ā".join([word] * n)) for word, n in injected_counts.items()),
    ]
    counts = Counter(run for _, text in rows for run in extract_letter_runs(text))
    actual = count_rows(
        group_spellings(extract_words(table(spark, rows).selectExpr("*", "0 AS run"))),
        "*",
    )
    assert actual == reference_corrections(counts)
    assert ("spelng", "speling", "spelling", 5, 1, 25) in actual


def test_empty_input_returns_no_spellings(no_docs):
    assert group_spellings(extract_words(no_docs)).collect() == []
