"""Substring deduplication: remove passages seen in an earlier document, using Rabin-Karp hashes.

Every window of words has two independent hashes. One selects its bucket and the other is its key
within that bucket. Bucket size stays constant as the corpus grows, so the collision probability
per window stays near 1e-13 at any scale.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from wordweir.llm.arrays import (
    to_binary_array,
    from_binary_array,
    offsets_to_row_indices,
    run_offsets,
    mix64,
)
from wordweir.llm.blocks import (
    Batches,
    select_id_and_text,
    sort_deterministically,
    map_batches,
    iter_text_blocks,
    unique_column_name,
    with_batch_columns,
)
from wordweir.llm.parcels import (
    PACKET_SCHEMA,
    ShuffleRouter,
    estimate_bucket_count,
    coalesce_parts,
    get_max_fan_out,
    pack,
    unpack,
)
from wordweir.llm.words import WordBatch, split_words

_TEXT_BYTES_PER_BUCKET = 8 << 20
_DOC_ID_NULLS_LAST = f"coalesce(bigint(doc_id), {2**63 - 1})"
_INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove from ``text`` every ``width``-word window that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input. Adds
    ``n_words`` (the count before removal), ``n_removed``, and ``removed`` (the maximal half-open
    word intervals). The remaining text keeps its original whitespace.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the
    same ID are processed independently and are not deduplicated against each other. Null IDs sort
    last. Other columns are preserved unless an output column has the same name. Empty input returns
    no rows.
    """
    texts = select_id_and_text(docs).withColumn("doc_id", expr(_DOC_ID_NULLS_LAST))
    n_buckets = estimate_bucket_count(texts, _TEXT_BYTES_PER_BUCKET)
    fan_out = get_max_fan_out(docs.sparkSession)
    by_window, by_holder = _build_shuffle_routes(n_buckets, fan_out)
    hash_windows = partial(_hash_windows, width, by_window)
    windows = map_batches(sort_deterministically(texts), hash_windows, PACKET_SCHEMA)
    repeats = by_window.deliver(
        windows, partial(_find_repeats, by_holder), PACKET_SCHEMA
    )

    id_col = unique_column_name(docs, "owner")
    keys_col = unique_column_name(docs, "keys")
    keys_by_doc = by_holder.deliver(
        repeats, _group_keys_by_document, "doc_id long, keys binary"
    )
    keys_by_doc = keys_by_doc.toDF(id_col, keys_col)
    joined = docs.join(
        keys_by_doc.hint("merge"), expr(f"{_DOC_ID_NULLS_LAST} = {id_col}"), "left"
    )
    remove_repeats = partial(_remove_repeats, width)
    return with_batch_columns(
        joined, remove_repeats, _RESULT_SCHEMA, "text", keys_col, isnull("text")
    ).drop(id_col, keys_col)


def _build_shuffle_routes(
    n_buckets: int, fan_out: int
) -> tuple[ShuffleRouter, ShuffleRouter]:
    """Build one router that shuffles by window and one that shuffles by document ID.

    The window router has a second set of buckets for windows already known to be duplicates.
    """
    return ShuffleRouter(
        2 * n_buckets, fan_out, _serialize_keys, _deserialize_keys
    ), ShuffleRouter(n_buckets, fan_out, _serialize_keys, _deserialize_keys)


def _hash_windows(width: int, by_window: ShuffleRouter, batches: Batches) -> Batches:
    """Route each distinct window in a block to its bucket, with its smallest ``doc_id`` there.

    Occurrences in later documents are known duplicates. They are routed by document ID instead, so
    a common passage does not become a hot key.
    """
    n_buckets = by_window.n_buckets // 2
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        window_starts, offsets = words.windows(width)
        keys = words.window_hashes(window_starts, width)
        doc_ids = block["doc_id"].to_numpy()[offsets_to_row_indices(offsets)]
        first_idx, duplicate_idx = _split_first_and_duplicates(keys, doc_ids)
        buckets = (
            words.window_hashes(window_starts[first_idx], width, seed=1) % n_buckets
        )
        yield from by_window.send(buckets, keys[first_idx], doc_ids[first_idx])
        buckets = n_buckets + _bucket_of(doc_ids[duplicate_idx], n_buckets)
        yield from by_window.send(buckets, keys[duplicate_idx], doc_ids[duplicate_idx])


def _find_repeats(
    by_holder: ShuffleRouter, bucket: int, parcels: Iterator[dict]
) -> Batches:
    """Emit the windows in this bucket that also occur under a smaller ``doc_id``.

    Only distinct windows are retained in memory.
    """
    seen = np.empty(0, np.uint64), np.empty(0, np.int64)
    for keys, doc_ids in coalesce_parts(
        _deserialize_keys(packet["columns"]) for packet in parcels
    ):
        if bucket < by_holder.n_buckets:
            keys, doc_ids = map(np.concatenate, zip(seen, (keys, doc_ids)))
            first_idx, duplicate_idx = _split_first_and_duplicates(keys, doc_ids)
            seen = keys[first_idx], doc_ids[first_idx]
            keys = keys[duplicate_idx]
            doc_ids = doc_ids[duplicate_idx]
        yield from by_holder.send(
            _bucket_of(doc_ids, by_holder.n_buckets), keys, doc_ids
        )


def _split_first_and_duplicates(
    keys: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per key for its smallest document ID, and all indices for larger IDs."""
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    group_idx = offsets_to_row_indices(group_offsets)
    ordered_ids = holders[order]
    is_duplicate = (
        ordered_ids > np.minimum.reduceat(ordered_ids, group_offsets[:-1])[group_idx]
    )
    first_idx = np.empty(len(group_offsets) - 1, np.int64)
    first_idx[group_idx[~is_duplicate]] = order[~is_duplicate]
    return np.sort(first_idx), np.sort(order[is_duplicate])


def _bucket_of(holders: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(holders.view(np.uint64)) % n_buckets


def _serialize_keys(keys: np.ndarray, holders: np.ndarray) -> bytes:
    return pack(keys, *pd.factorize(holders))


def _deserialize_keys(parcel: bytes) -> tuple[np.ndarray, np.ndarray]:
    keys, codes, unique_ids = unpack(parcel, np.uint64, np.int64, np.int64)
    return keys, unique_ids[codes]


def _group_keys_by_document(_bucket: int, parcels: Iterator[dict]) -> Batches:
    keys, doc_ids = map(
        np.concatenate,
        zip(*(_deserialize_keys(packet["columns"]) for packet in parcels)),
    )
    order = np.argsort(doc_ids, kind="stable")
    group_offsets = run_offsets(doc_ids[order])
    unique_ids = doc_ids[order[group_offsets[:-1]]]
    yield pa.record_batch(
        {"doc_id": unique_ids, "keys": to_binary_array(keys[order], group_offsets)}
    )


def _remove_repeats(
    width: int, texts: pa.Array, repeats: pa.Array, is_null: pa.Array
) -> dict:
    words = split_words(texts)
    window_starts, offsets = words.windows(width)
    keys = words.window_hashes(window_starts, width)
    repeat_keys, repeat_offsets = from_binary_array(repeats, np.uint64)

    output_texts = texts.to_pylist()
    removed = [[] for _ in range(len(texts))]
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(repeat_offsets)):
        row_keys = keys[offsets[row] : offsets[row + 1]]
        is_repeat = np.isin(
            row_keys, repeat_keys[repeat_offsets[row] : repeat_offsets[row + 1]]
        )
        if is_repeat.any():
            starts, ends = _merge_overlapping_windows(np.flatnonzero(is_repeat), width)
            output_texts[row] = _remove_word_intervals(words, row, starts, ends)
            removed[row] = list(zip(starts.tolist(), ends.tolist()))
            n_removed[row] = (ends - starts).sum()
    return {
        "text": pa.array(
            output_texts, pa.string(), mask=is_null.to_numpy(zero_copy_only=False)
        ),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": pa.array(removed, _INTERVALS_TYPE),
    }


def _merge_overlapping_windows(
    window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into intervals. ``window_starts`` must be sorted."""
    has_gap = np.diff(window_starts) > width
    return (
        window_starts[np.append(True, has_gap)],
        window_starts[np.append(has_gap, True)] + width,
    )


def _remove_word_intervals(
    words: WordBatch, row: int, starts: np.ndarray, ends: np.ndarray
) -> str:
    """Remove word intervals and their trailing whitespace from one text.

    If an interval ends the text, the whitespace before it is removed too.
    """
    text_start, text_end = words.text_bounds[row : row + 2]
    byte_offsets = np.append(
        words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
    )
    retained_spans = zip(
        [text_start, *byte_offsets[ends]], [*byte_offsets[starts], text_end]
    )
    text = b"".join(words.data[start:end].tobytes() for start, end in retained_spans)
    return (text.rstrip() if byte_offsets[ends[-1]] == text_end else text).decode()
