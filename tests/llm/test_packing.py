import tracemalloc
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wordweir.llm.packing import (
    assemble_sequences,
    minimum_bin_slack,
    pack_documents,
    plan_sequences,
)
from wordweir.llm.tokenizing import TextEncoder, get_tokenizer_path

pytestmark = pytest.mark.usefixtures("vocabularies")


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 20), st.integers(1, 6), max_size=4),
    st.booleans(),
    st.booleans(),
)
def test_each_sequence_has_minimum_slack_for_remaining_pieces(
    histogram, start_with_longest, prefer_frequent
):
    remaining = Counter(histogram)
    for combination, n_repeats in minimum_bin_slack(
        histogram, 20, start_with_longest, prefer_frequent
    ):
        for _ in range(n_repeats):
            min_fill = {max(remaining): max(remaining)} if start_with_longest else {}
            choices = (
                range(min_fill.get(size, 0), size * n + 1, size)
                for size, n in remaining.items()
            )
            best_fill = max(
                total for total in map(sum, product(*choices)) if total <= 20
            )
            assert sum(size * n for size, n in combination.items()) == best_fill
            assert Counter(combination) <= remaining
            remaining -= Counter(combination)
    assert not remaining


@pytest.mark.parametrize("common_length", [1, 110, 175, 330])
def test_uses_no_more_sequences_than_best_fit_decreasing(common_length):
    sampled_lengths = (
        np.random.default_rng(0).lognormal(4.8, 0.9, size=1000).astype(int) % 512 + 1
    )
    lengths = [*sampled_lengths.tolist(), *[common_length] * 500]
    bin_slack = []
    for length in sorted(lengths, reverse=True):
        best_idx = bisect_left(bin_slack, length)
        insort(
            bin_slack,
            (bin_slack.pop(best_idx) if best_idx < len(bin_slack) else 512) - length,
        )
    assert sum(
        n_repeats for _, n_repeats in plan_sequences(Counter(lengths), 512)
    ) <= len(bin_slack)


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**9 + length**3 for length in range(1, 257)}
    plan = list(plan_sequences(histogram, 256))
    assert len(plan) < 3 * 256
    assert sum(
        sum(combination.values()) * n_repeats for combination, n_repeats in plan
    ) == sum(histogram.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(documents, name):
    texts = [text or "" for _, text in documents]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in ("unknown words", "remembered words"):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_word_cache_is_compact_and_avoids_retokenizing(monkeypatch):
    encoder = TextEncoder(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    )
    words = list(map("".join, product("abcdefgh", repeat=5)))
    texts = pa.array(words)
    reversed_texts = pa.array(words[::-1])
    encoder.encode(texts[:1])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        n_ids = len(encoder.encode(texts)[0])
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 40 * len(words)

    monkeypatch.setattr(encoder, "_model", None)
    assert len(encoder.encode(reversed_texts)[0]) == n_ids


def test_packs_all_tokens_into_contiguous_sequences(docs, documents):
    path = get_tokenizer_path("word_bpe_49k.json")
    capacity = 512
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            expected[doc_id, piece, start, len(piece_ids), piece_ids.tobytes()] += 1

    packed = pack_documents(docs, path, capacity)
    rows = packed.orderBy("offset").collect()
    assert Counter(tuple(row[:5]) for row in rows) == expected
    sequences = defaultdict(bytes)
    for row in rows:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.token_ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= sum(row.length for row in rows) // capacity + 2
    assert {
        x.sequence_id: x.token_ids for x in assemble_sequences(packed).collect()
    } == sequences


def test_empty_input_returns_no_pieces(no_docs):
    pieces = pack_documents(no_docs, get_tokenizer_path("word_bpe_49k.json"))
    assert pieces.collect() == assemble_sequences(pieces).collect() == []
