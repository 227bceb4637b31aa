"""Byte-level BPE that encodes each distinct word in the corpus once, rather than every occurrence.

1. Each block of documents is exploded into pre-tokens, here called words. The block records the
   word at each position and deduplicates its words, so frequent words do not become hot keys.
2. The deduplicated words are shuffled by hash in packets (the ``parcels`` column), and each bucket
   encodes its distinct words.
3. The token IDs are joined back to their blocks and reassembled by position.

Decoding joins token IDs to a lookup table of token bytes. The table is only as large as the
vocabulary file, so it is broadcast and joined map-side, which preserves each document's token order.
"""

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by
from wordweir.functions.sql import drop_first
from wordweir.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    to_list_array,
)
from wordweir.llm.blocks import (
    Batches,
    select_id_and_text,
    sort_deterministically,
    map_batches,
    slice_by_weight,
    iter_text_blocks,
)
from wordweir.llm.parcels import (
    estimate_bucket_count,
    group_indices_by_bucket,
    map_buckets,
    get_max_fan_out,
    pack,
    unpack,
)
from wordweir.llm.pretokens import Pretokenizer

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 8 << 20
_TEXT_BYTES_PER_BUCKET = 16 << 20
# Above this many distinct words, a bucket clears its cache and re-encodes any words that recur.
_MAX_KNOWN_WORDS = 2_000_000
_TOKENS_PER_BATCH = 200_000
_BLOCK_SCHEMA = "block long, parcels array<struct<bucket long, columns binary>>"
# A block's first packet is not sent to a bucket. It holds the layout: document IDs, their null
# mask, word counts per document, and each word's packet index and position within that packet.
_LAYOUT_DTYPES = (np.int64, np.bool_, np.int32, np.int32, np.int32)


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each text using a ``.tiktoken`` ranks file, returning ``doc_id`` and ``ids``.

    No special tokens are used. Null or empty texts produce no token IDs, and long texts or words are
    not truncated. Each input row produces one output row, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input produces no rows.
    """
    texts = select_id_and_text(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    # Cap the bucket count to avoid near-empty packets. Large buckets are safe, as they stream packets.
    n_buckets = min(
        estimate_bucket_count(texts, _TEXT_BYTES_PER_BUCKET),
        get_max_fan_out(docs.sparkSession),
    )
    explode = partial(_explode_words, Pretokenizer.like_tiktoken(pattern), n_buckets)
    # Both consumers of the blocks reuse this shuffle, and the join needs no additional one.
    blocks = map_batches(
        sort_deterministically(texts), explode, _BLOCK_SCHEMA
    ).repartition("block")
    encoded = map_buckets(
        blocks.selectExpr("block", f"inline({drop_first('parcels')})"),
        partial(_encode_bucket, ranks),
        "block long, bucket long, ids binary",
    )
    ids_by_block = aggregate_by(
        encoded, ["block"], answers="sort_array(collect_list(struct(bucket, ids)))"
    )
    blocks_with_ids = blocks.join(ids_by_block.hint("merge"), "block", "left")
    return map_batches(
        blocks_with_ids, _reassemble_documents, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the token IDs in each row, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    Null or empty lists decode to empty bytes, and null or unknown token IDs are skipped. Duplicate
    rows are preserved, other columns are ignored, and empty input produces no rows.
    """
    table = encoded.sparkSession.sparkContext.broadcast(load_token_bytes(ranks_path))
    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    schema = "doc_id long, ids array<int>, decoded binary"
    return map_batches(ids_df, partial(_join_token_bytes, table), schema)


def load_token_bytes(ranks_path: str) -> pa.BinaryArray:
    """Load token bytes indexed by token ID, with an empty final entry for unknown IDs."""
    tokens = {
        rank: token
        for token, rank in parse_ranks(Path(ranks_path).read_bytes()).items()
    }
    return pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 2)])


def parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = map(bytes.split, filter(None, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _build_word_encoder(ranks: bytes) -> tiktoken.Encoding:
    """Build a BPE encoder that treats its entire input as a single word."""
    return tiktoken.Encoding(
        "word", pat_str=r"(?s).+", mergeable_ranks=parse_ranks(ranks), special_tokens={}
    )


def _explode_words(splitter: Pretokenizer, n_buckets: int, batches: Batches) -> Batches:
    """Yield one row per block, keyed by a hash of its content, partition ID and block index."""
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(iter_text_blocks(batches, _BLOCK_BYTES)):
        packets = _block_to_packets(block, splitter, n_buckets)
        content = b"".join(packet["columns"] for packet in packets)
        block_id = (
            xxhash.xxh3_64_intdigest(content, seed=partition_id << 32 | block_index)
            >> 1
        )
        yield pa.record_batch({"block": [block_id], "parcels": [packets]})


def _block_to_packets(
    block: pa.RecordBatch, splitter: Pretokenizer, n_buckets: int
) -> list[dict]:
    """Return the block's layout packet, followed by packets of its distinct words grouped by bucket.

    The layout references each word by its packet index and position within that packet.
    """
    exploded = splitter.split(block["text"])
    n_words = np.array([len(words) for words in exploded], np.int32)
    dict_chunks = pa.chunked_array(exploded).dictionary_encode().chunks
    codes = pa.chunked_array(
        [chunk.indices for chunk in dict_chunks], pa.int32()
    ).to_numpy()
    words = (
        dict_chunks[-1].dictionary.cast(pa.binary())
        if dict_chunks
        else pa.array([], pa.binary())
    )
    del exploded, dict_chunks
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    buckets = np.fromiter(hashes, np.uint64, len(words)) % n_buckets

    # Sort by descending frequency, then lexicographically, which compresses best.
    order = pc.sort_indices(words).to_numpy()
    order = order[np.argsort(-np.bincount(codes)[order], kind="stable")]
    packet_indices, positions = np.zeros((2, len(words)), np.int32)
    packets = []
    for bucket, indices in group_indices_by_bucket(buckets[order]):
        indices = order[indices]
        packet_indices[indices], positions[indices] = len(packets), np.arange(
            len(indices)
        )
        word_bytes, offsets = from_binary_array(words.take(indices))
        lengths = np.diff(offsets).astype(np.int32)
        packets.append({"bucket": bucket, "columns": pack(word_bytes, lengths)})

    doc_ids = block["doc_id"].fill_null(0)
    is_null = block["doc_id"].is_null()
    layout = pack(
        np.asarray(doc_ids),
        np.asarray(is_null),
        n_words,
        packet_indices[codes],
        positions[codes],
    )
    return [{"bucket": -1, "columns": layout}, *packets]


def _encode_bucket(ranks: Broadcast, bucket: int, parcels: Iterator[dict]) -> Batches:
    """Encode each packet of words and yield their token IDs."""
    encode_word, cache = _build_word_encoder(ranks.value).encode_ordinary, {}
    for packet in parcels:
        if len(cache) > _MAX_KNOWN_WORDS:
            cache.clear()
        word_bytes, lengths = unpack(packet["columns"], np.uint8, np.int32)
        words = to_binary_array(word_bytes, lengths_to_offsets(lengths)).to_numpy(
            zero_copy_only=False
        )
        cache |= {
            x: array("i", encode_word(x.decode())).tobytes()
            for x in words
            if x not in cache
        }
        ids, offsets = from_binary_array(
            pa.array([cache[x] for x in words], pa.binary()), np.int32
        )
        packed_ids = pack(ids, np.diff(offsets).astype(np.int32))
        yield pa.record_batch(
            {"block": [packet["block"]], "bucket": [bucket], "ids": [packed_ids]}
        )


def _reassemble_documents(batches: Batches) -> Batches:
    blocks = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for block in blocks:
        layout, *word_packets = block["parcels"]
        doc_ids, is_null, n_words, packet_indices, positions = unpack(
            layout["columns"], *_LAYOUT_DTYPES
        )
        results = [
            unpack(result["ids"], np.int32, np.int32)
            for result in block["answers"] or []
        ]
        if len(results) != len(word_packets):
            raise RuntimeError("the documents changed while they were being encoded")
        encoded_packets = [
            to_binary_array(ids, lengths_to_offsets(lengths))
            for ids, lengths in results
        ]
        ids_by_word = pa.concat_arrays(encoded_packets or [pa.array([], pa.binary())])
        packet_offsets = lengths_to_offsets(
            np.array([len(words) for words in encoded_packets], np.int64)
        )
        doc_offsets = lengths_to_offsets(n_words)
        for row_slice in slice_by_weight(n_words, _TOKENS_PER_BATCH):
            word_slice = slice(
                doc_offsets[row_slice.start], doc_offsets[row_slice.stop]
            )
            ordered_ids = ids_by_word.take(
                packet_offsets[packet_indices[word_slice]] + positions[word_slice]
            )
            ids, word_offsets = from_binary_array(ordered_ids, np.int32)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[row_slice], mask=is_null[row_slice]),
                    "ids": to_list_array(
                        ids, word_offsets[lengths_to_offsets(n_words[row_slice])]
                    ),
                }
            )


def _join_token_bytes(table: Broadcast, batches: Batches) -> Batches:
    unknown_id = len(table.value) - 1
    for batch in batches:
        n_tokens = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(n_tokens, _TOKENS_PER_BATCH):
            ids = (
                batch["ids"][row_slice]
                .flatten()
                .fill_null(unknown_id)
                .to_numpy()
                .view(np.uint32)
            )
            data, offsets = from_binary_array(
                table.value.take(np.minimum(ids, unknown_id))
            )
            decoded = to_binary_array(
                data, offsets[lengths_to_offsets(n_tokens[row_slice])]
            )
            yield batch[row_slice].append_column("decoded", decoded)
