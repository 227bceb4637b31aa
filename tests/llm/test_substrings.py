from collections import Counter
from math import inf

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    count_rows,
    table,
    reference_split_words,
)
from wordweir.llm import parcels, substrings
from wordweir.llm.substrings import remove_repeated_passages


def reference_substring_dedup(documents, width):
    def sliding_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    ranked = [
        (inf if doc_id is None else doc_id, reference_split_words(text))
        for doc_id, text in documents
    ]
    min_rank_by_window = {
        x: rank
        for rank, words in sorted(ranked, reverse=True)
        for x in sliding_windows(words)
    }
    for (doc_id, _), (rank, words) in zip(documents, ranked):
        starts = (
            i
            for i, window in enumerate(sliding_windows(words))
            if min_rank_by_window[window] < rank
        )
        removed = {i for start in starts for i in range(start, start + width)}
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), frozenset(removed), remaining_words


@pytest.mark.parametrize("width", [50, 2])
def test_removed_spans_match_brute_force(docs, documents, width):
    rows = remove_repeated_passages(docs, width).collect()
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            frozenset(i for start, end in row.removed for i in range(start, end)),
            tuple(reference_split_words(row.text)),
        )
        for row in rows
    )
    assert actual == Counter(reference_substring_dedup(documents, width))
    assert all(
        a.end < b.start for row in rows for a, b in zip(row.removed, row.removed[1:])
    )
    assert all((row.doc_id, row.text) in documents for row in rows if not row.removed)
    assert all(
        row[name] == "own"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - {"n_words"}
    )
    if width == 50:
        modified_texts = {row.doc_id: row.text for row in rows if row.removed}
        emptied_texts = dict.fromkeys([33, 2**62, None], "")
        assert modified_texts == {
            28: "between",
            29: " lead",
            31: "end",
            35: "more",
            **emptied_texts,
        }


def test_multi_stage_shuffle_matches_brute_force(relaying_spark, documents):
    deduplicated = remove_repeated_passages(table(relaying_spark, documents), width=2)
    expected = Counter(row[:3] for row in reference_substring_dedup(documents, width=2))
    assert count_rows(deduplicated, "doc_id", "n_words", "n_removed") == expected


def test_bucket_reduction_is_incremental_and_order_independent(monkeypatch):
    monkeypatch.setattr(parcels, "_RECORDS_PER_STEP", 1)
    window_route, document_route = substrings._build_shuffle_routes(
        n_buckets=1, fan_out=2
    )
    batches = [
        pa.record_batch({"doc_id": [i], "text": [f"a b c{i}"]}) for i in (5, 7, 2, 9)
    ]
    windows = pa.Table.from_batches(
        substrings._hash_windows(2, window_route, batches)
    ).to_pylist()
    repeats = pa.Table.from_batches(
        substrings._find_repeats(document_route, 0, windows)
    ).to_pylist()
    assert next(substrings._group_keys_by_document(0, repeats))[
        "doc_id"
    ].to_pylist() == [5, 7, 9]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
