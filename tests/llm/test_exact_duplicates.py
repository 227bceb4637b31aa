"""Test cuckoo filter membership, and compare the digest index with a pure-Python group-by."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, count_rows, table
from wordweir.llm import exact_duplicates
from wordweir.llm.cuckoo import CuckooFilter, FilterOverflowError
from wordweir.llm.exact_duplicates import DigestIndex, deduplicate
from wordweir.session import write_and_read


def random_keys(seed: int, n_keys: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, n_keys)


def group_ids_by_text(documents) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        groups[text or ""].append(doc_id)
    return groups


def assert_index_matches(index: DigestIndex, documents) -> None:
    groups = group_ids_by_text(documents)
    assert count_rows(
        index.groups(), "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )


def collect_filters(index: DigestIndex) -> list[CuckooFilter]:
    return [CuckooFilter(row.slots) for row in index.filters.collect()]


def test_nearly_full_filter_has_no_false_negatives_after_deletes():
    keys = random_keys(0, 62_000)
    absent_keys = random_keys(1, 200_000)
    cuckoo = CuckooFilter.with_room_for(len(keys))
    cuckoo.insert(keys)
    assert cuckoo.n_keys / cuckoo.n_slots > 0.94
    assert (
        cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).mean() < 1 / 4000
    )

    cuckoo = CuckooFilter(bytes(cuckoo))
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all()
        and cuckoo.contains(keys[::2]).mean() < 1 / 2000
    )
    cuckoo.delete(keys[1::2])
    assert cuckoo.n_keys == 0
    with pytest.raises(KeyError):
        cuckoo.delete(keys[:1])


@pytest.mark.parametrize("n_keys", [4096, 5000])
def test_insert_beyond_capacity_raises_overflow_error(n_keys):
    with pytest.raises(FilterOverflowError):
        CuckooFilter.with_room_for(3000).insert(random_keys(0, n_keys))


def test_extend_flags_duplicates_and_inserts_false_positives():
    keys = random_keys(0, 120_000)
    cuckoo, hits = exact_duplicates._extend(
        None, np.concatenate([keys, keys[:500], keys[:9]])
    )
    false_positives = np.setdiff1d(hits, keys[:500])
    assert np.isin(keys[:500], hits).all() and 0 < len(false_positives) < 30
    cuckoo.delete(np.setdiff1d(keys, false_positives))
    assert cuckoo.contains(false_positives).all() and cuckoo.n_keys == len(
        false_positives
    )


def test_deduplicates_edge_case_rows_by_exact_text(docs, documents):
    assert_index_matches(DigestIndex.of(docs), documents)
    deduped_df = deduplicate(docs)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(
        (row.doc_id, row.text or "") for row in deduped_df.collect()
    ) == Counter((ids[-1], text) for text, ids in group_ids_by_text(documents).items())


def test_digest_collisions_do_not_merge_distinct_texts(
    crowded_spark, documents, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "DIGEST", "bigint(length(text) % 3)")
    rows = documents + [(i, "a hot text") for i in range(100, 150)]
    assert_index_matches(DigestIndex.of(table(crowded_spark, rows)), rows)


def test_compares_only_filter_hits_and_collapses_hot_keys(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    index = DigestIndex.of(docs)
    assert index.repeated.count() < 10
    assert sum(cuckoo.n_slots for cuckoo in collect_filters(index)) < 40_000
    assert count_rows(index.groups(), "group_size") == {(1,): 20_000, (10_000,): 10_000}


def test_index_supports_inserts_and_deletes_and_resizes_full_filters(
    spark, no_docs, tmp_path
):
    first_batch = [(i, f"text {i % 30}") for i in range(40)]
    second_batch = [(i, f"text {i - 80}") for i in range(100, 1100)] + [
        (7000, "text 500")
    ]
    assert_index_matches(empty_index := DigestIndex.of(no_docs), [])
    small_index = empty_index.insert(write_and_read(table(spark, first_batch)))
    large_index = small_index.insert(write_and_read(table(spark, second_batch))).save(
        str(tmp_path)
    )
    assert_index_matches(large_index, first_batch + second_batch)
    assert max(x.n_slots for x in collect_filters(small_index)) < min(
        x.n_slots for x in collect_filters(large_index)
    )

    deleted_ids = {0, 30, 31, 15, 7000, 999_999}
    final_index = large_index.delete(
        table(spark, [(doc_id, None) for doc_id in [*deleted_ids, None]])
    )
    remaining_docs = [
        row for row in first_batch + second_batch if row[0] not in deleted_ids
    ]
    assert_index_matches(final_index, remaining_docs)
    assert sum(cuckoo.n_keys for cuckoo in collect_filters(final_index)) == len(
        group_ids_by_text(remaining_docs)
    )
    queries_df = table(
        spark, enumerate(["text 0", "text 1", "text 25", "Text 25", None])
    )
    assert count_rows(final_index.look_up(queries_df), "*") == Counter(
        [(0, None, 0), (1, 1, 1), (2, 105, 2), (3, None, 0), (4, None, 0)]
    )


def test_insert_reshards_when_shards_exceed_key_limit(
    spark, docs, documents, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "KEYS_PER_SHARD", 12)
    new_docs = [(i, str(i % 50)) for i in range(100, 170)]
    index = DigestIndex.of(docs)
    resharded_index = index.insert(table(spark, new_docs))
    assert resharded_index.n_shards > 2 * index.n_shards
    assert_index_matches(resharded_index, documents + new_docs)
