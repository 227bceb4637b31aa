import re
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import count_rows, reference_components, reference_split_words
from wordweir.llm.blocks import (
    map_batches,
    slice_by_weight,
    iter_text_blocks,
    rebatch_by_key,
    with_batch_columns,
)
from wordweir.llm.components import connected_components, local_components
from wordweir.llm.parcels import (
    PACKET_SCHEMA,
    ShuffleRouter,
    group_indices_by_bucket,
    pack,
    unpack,
)
from wordweir.llm.words import split_words

fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(
    st.lists(st.none() | st.text("aB é😀\t\n\x1c ", max_size=12), max_size=6),
    st.booleans(),
)
def test_split_words_splits_on_ascii_whitespace(texts, lower):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], lower=lower)
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    actual = [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [reference_split_words(text, lower) for text in texts]


@fast_settings
@given(st.lists(st.text("ab ", max_size=40), max_size=5), st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    words = split_words(pa.array(texts, pa.string()))
    starts, _ = words.windows(width)
    windows = [tuple(words.codes[start : start + width]) for start in starts]
    hashes = words.window_hashes(starts, width).tolist()
    assert len(windows) == sum(max(len(text.split()) - width + 1, 0) for text in texts)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


@fast_settings
@given(st.lists(st.integers(0, 5), min_size=1, max_size=30), st.integers(1, 7))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    rows = pa.record_batch({"key": sorted(keys)})
    batches = (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@fast_settings
@given(st.lists(st.integers(0, 50), min_size=1, max_size=30))
def test_slice_by_weight_covers_all_items_and_respects_limit(weights):
    chunks = [weights[chunk] for chunk in slice_by_weight(np.array(weights), 20)]
    assert sum(chunks, []) == weights
    assert all(sum(chunk[:-1]) <= 20 for chunk in chunks)


def test_long_text_is_not_split_across_blocks():
    texts = ["a" * 100, "b" * 5000, "c" * 100, "d" * 100]
    blocks = [
        x["text"].to_pylist()
        for x in iter_text_blocks([pa.record_batch({"text": texts})], 1000)
    ]
    assert len(blocks) > 1 and sum(blocks, []) == texts


def test_worker_releases_freed_memory_between_batches(spark):
    session, retained = spark.newSession(), []
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")

    def fragment_heap(_texts: pa.Array) -> dict:
        status_path = Path("/proc/self/status")
        status_before = status_path.read_text()
        arrays = [np.ones(5000) for _ in range(5000)]
        retained.extend(arrays[99::100])
        rss_kb = (
            int(re.search(r"RssAnon:\s+(\d+)", x)[1])
            for x in (status_before, status_path.read_text())
        )
        return {"kb_before": [next(rss_kb)], "kb_at_peak": [next(rss_kb)]}

    texts_df = session.range(0, 2, 1, 1).selectExpr("string(id) AS text")
    schema = "kb_before long, kb_at_peak long"
    first, second = with_batch_columns(
        texts_df, fragment_heap, schema, "text"
    ).collect()
    assert first.kb_at_peak - second.kb_before > 100_000


def test_pack_unpack_round_trip_by_bucket():
    keys = np.array([2**63 + 1, 5, 7, 5], np.uint64)
    flags = np.array([True, False, True, True])
    packets = {
        bucket: pack(keys[idx], flags[idx], keys[:0])
        for bucket, idx in group_indices_by_bucket(keys % 3)
    }
    unpacked = {
        bucket: unpack(packet, np.uint64, np.bool_, np.uint64)
        for bucket, packet in packets.items()
    }
    assert {
        bucket: [column.tolist() for column in columns]
        for bucket, columns in unpacked.items()
    } == {
        0: [[2**63 + 1], [True], []],
        1: [[7], [True], []],
        2: [[5, 5], [False, True], []],
    }


def make_int64_router(n_buckets, fan_out):
    return ShuffleRouter(
        n_buckets, fan_out, pack, lambda packet: unpack(packet, np.int64)
    )


@pytest.mark.parametrize(
    "n_buckets, n_hops", [(1, 1), (1000, 1), (1001, 2), (10**8, 3)]
)
def test_packets_per_block_are_bounded_by_fan_out(n_buckets, n_hops):
    router = make_int64_router(n_buckets, fan_out=1000)
    buckets = np.random.default_rng(0).integers(n_buckets, size=50_000)
    assert sum(map(len, router.send(buckets, buckets))) <= 1000
    assert len(router.strides) == n_hops


@pytest.mark.parametrize("fan_out", [50, 8, 4])
def test_router_delivers_each_record_to_its_bucket_exactly_once(spark, fan_out):
    router = make_int64_router(50, fan_out)

    def send(batches):
        for batch in batches:
            yield from router.send(
                batch["id"].to_numpy() ** 2 % 50, batch["id"].to_numpy()
            )

    def receive(bucket, packets):
        numbers = np.concatenate(
            [router.unwrap(packet["columns"])[0] for packet in packets]
        )
        yield pa.record_batch({"bucket": [bucket], "numbers": [np.sort(numbers)]})

    packets_df = map_batches(spark.range(0, 3000, numPartitions=5), send, PACKET_SCHEMA)
    rows = router.deliver(
        packets_df, receive, "bucket long, numbers array<long>"
    ).collect()
    expected = {
        bucket: [i for i in range(3000) if i**2 % 50 == bucket] for bucket in range(50)
    }
    assert sorted(map(tuple, rows)) == [item for item in expected.items() if item[1]]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(local_components(20, left, right))) == reference_components(
        range(20), edges
    )


def test_connected_components_match_reference_on_chain_and_star_graphs(crowded_spark):
    chain = Random(0).sample(range(24), 24)
    edges = [*zip(chain, chain[1:]), (50, 50), (60, 61), (61, 60)]
    edges += [(100, leaf) for leaf in range(101, 141)] + [
        (999, leaf) for leaf in range(900, 940)
    ]
    edges_df = crowded_spark.createDataFrame([*edges, (60, None)], "x long, y long")
    components_df = connected_components(edges_df)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert set(count_rows(components_df, "node", "component_id").items()) == {
        (pair, 1) for pair in expected.items() if pair[0] != pair[1]
    }
