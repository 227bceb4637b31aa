"""Exact word and bigram counts for a corpus, stored as three materialized tables of parts.

* A *block* holds a few megabytes of text, dictionary-encoded against its own vocabulary.
* A *shard* holds the words in one hash range, with their corpus-wide counts.
* A *tile* holds the bigrams in one hash bucket, with their corpus-wide counts.

Each block deduplicates its words and bigrams before the shuffle, and the bigrams of a given word
are spread across all tiles, so frequent words and bigrams do not become hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wordweir.llm.arrays import run_offsets, mix64
from wordweir.llm.blocks import Batches, map_batches, iter_text_blocks
from wordweir.llm.parcels import group_indices_by_bucket
from wordweir.llm.parts import (
    Inbox,
    Rows,
    decode_routing_table,
    serialize_arrays,
    delta_encode,
    aggregate_messages,
    map_parts,
    message,
    encode_routing_table,
    cogroup_messages,
    store_parts,
    deserialize_arrays,
)
from wordweir.llm.words import split_words

# Hash of the end-of-text token, which also serves as the context of a text's first word.
_BOUNDARY_HASH = np.uint64(0)
_BLOCK_BYTES = 6 << 20
# A word ID is the shard number followed by this many bits for the word's index within the shard.
_INDEX_BITS = 32

_BLOCK_SCHEMA = "part long, n_tokens long, n_words long, words binary, texts binary"
_SHARD_SCHEMA = "n_tokens long, n_words long, counts binary, blocks binary"
_TILE_SCHEMA = "repeated binary, lone binary, blocks binary, times_seen binary"


@dataclass(frozen=True)
class PartitionLayout:
    """Hash partitioning of words into shards and bigrams into tiles. Tile IDs follow shard IDs."""

    n_shards: int
    n_tiles: int

    def shards_of(self, word_hashes: np.ndarray) -> np.ndarray:
        return (word_hashes >> 32) * self.n_shards >> 32

    def tiles_of(
        self, context_hashes: np.ndarray, word_hashes: np.ndarray
    ) -> np.ndarray:
        return self.n_shards + mix64(context_hashes * 3 + word_hashes) % self.n_tiles


@dataclass(frozen=True)
class Bigrams:
    """The block, shard and tile tables, plus the training set's total and distinct token counts."""

    blocks: DataFrame
    shards: DataFrame
    tiles: DataFrame
    layout: PartitionLayout
    n_tokens: int
    n_words: int

    @classmethod
    def count(cls, texts: DataFrame, tokens_per_task: int) -> "Bigrams":
        """Index all ``doc_id, is_training, text`` rows, computing counts from training rows only."""
        blocks = store_parts(map_batches(texts, _make_blocks, _BLOCK_SCHEMA))
        n_tokens, n_vocab_entries = _sizes(blocks)
        layout = PartitionLayout(
            n_vocab_entries // tokens_per_task + 1, n_tokens // tokens_per_task + 1
        )
        word_messages = map_parts(
            blocks.select("part", "words"), partial(_send_words_to_shards, layout)
        )
        shards = store_parts(
            aggregate_messages(word_messages, _merge_words, _SHARD_SCHEMA)
        )
        index_messages = map_parts(shards.select("part", "blocks"), _send_word_indices)
        bigram_messages = cogroup_messages(
            blocks, index_messages, partial(_send_bigrams_to_tiles, layout)
        )
        tiles = store_parts(
            aggregate_messages(bigram_messages, _merge_bigrams, _TILE_SCHEMA)
        )
        return cls(blocks, shards, tiles, layout, *_sizes(shards))


class Block:
    """A deserialized block: its texts, distinct bigrams, and the bigram that ends at each token."""

    def __init__(self, row: dict, layout: PartitionLayout):
        hashes = deserialize_arrays(row["words"])[0].cumsum()
        self.ids, self.is_training, self.lengths, self.codes = deserialize_arrays(
            row["texts"]
        )
        bigram_keys = np.roll(self.codes, 1) << 32 | self.codes
        bigram_keys, self.bigram_of = np.unique(bigram_keys, return_inverse=True)
        self.contexts = bigram_keys >> 32
        self.words = bigram_keys & 0xFFFFFFFF
        self.by_tile = dict(
            group_indices_by_bucket(
                layout.tiles_of(hashes[self.contexts], hashes[self.words])
            )
        )


class Tile:
    """The bigrams of a stored tile that occur more than once in the training set.

    A *role* encodes a word and its side of the bigram: ``2 * word_id`` as the context, or
    ``2 * word_id + 1`` as the target (the "dish" in Chinese restaurant process terms).
    ``contexts`` and ``dishes`` hold each bigram's indices into the sorted ``roles`` array.
    """

    def __init__(self, serialized: bytes):
        role_deltas, context_deltas, self.dishes, self.counts = deserialize_arrays(
            serialized
        )
        self.roles = role_deltas.cumsum()
        self.contexts = context_deltas.cumsum()

    def per_role(self, values: np.ndarray) -> np.ndarray:
        """Sum per-bigram values by role."""
        sums = (
            np.bincount(indices, values, len(self.roles))
            for indices in (self.contexts, self.dishes)
        )
        return sum(sums).astype(np.int64)


def split_by_shard(roles: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each shard ID with its slice of the sorted ``roles`` array."""
    shards = roles >> _INDEX_BITS + 1
    for start, end in pairwise(run_offsets(shards).tolist()):
        yield int(shards[start]), slice(start, end)


def shard_local_indices(roles: np.ndarray) -> np.ndarray:
    """Return each role's index within its shard."""
    return roles % (2 << _INDEX_BITS)


def _sizes(parts: DataFrame) -> tuple[int, int]:
    return parts.selectExpr(
        "coalesce(sum(n_tokens), 0)", "coalesce(sum(n_words), 0)"
    ).first()


def _make_blocks(batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, texts in enumerate(
        iter_text_blocks(batches, _BLOCK_BYTES), first_block_id
    ):
        words = split_words(texts["text"], lower=True)
        hashes = np.append(words.vocabulary_hashes(), _BOUNDARY_HASH)
        hashes, ranks = np.unique(hashes, return_inverse=True)
        codes = ranks[np.insert(words.codes, words.bounds[1:], len(words.vocabulary))]
        is_training = texts["is_training"].to_numpy(False)
        lengths = words.counts + 1
        counts = np.bincount(codes[is_training.repeat(lengths)], minlength=len(hashes))
        block = {
            "part": block_id,
            "n_tokens": len(codes),
            "n_words": len(hashes),
            "words": serialize_arrays(delta_encode(hashes), counts),
            "texts": serialize_arrays(
                texts["doc_id"].to_numpy(), is_training, lengths, codes
            ),
        }
        yield pa.RecordBatch.from_pylist([block])


def _send_words_to_shards(layout: PartitionLayout, block: dict) -> Rows:
    hash_deltas, counts = deserialize_arrays(block["words"])
    hashes = hash_deltas.cumsum()
    for shard_id, indices in group_indices_by_bucket(layout.shards_of(hashes)):
        yield message(
            shard_id, block["part"], delta_encode(hashes[indices]), counts[indices]
        )


def _merge_words(inbox: Inbox) -> dict:
    block_ids, end_offsets, (hashes, counts) = _joined(inbox)
    word_indices, _ = pd.factorize(hashes, sort=True)
    counts = np.bincount(word_indices, counts).astype(np.int64)
    return {
        "n_tokens": int(counts.sum()),
        "n_words": int(np.count_nonzero(counts)),
        "counts": serialize_arrays(counts),
        "blocks": encode_routing_table(
            dict(zip(block_ids, np.split(word_indices, end_offsets)))
        ),
    }


def _send_word_indices(shard: dict) -> Rows:
    for block_id, word_indices in decode_routing_table(shard["blocks"]):
        yield message(block_id, shard["part"], delta_encode(word_indices))


def _send_bigrams_to_tiles(layout: PartitionLayout, row: dict, inbox: Inbox) -> Rows:
    block = Block(row, layout)
    word_ids = np.concatenate(
        [shard_id << _INDEX_BITS | x.cumsum() for shard_id, (x,) in inbox.items()]
    )
    training_bigrams = block.bigram_of[block.is_training.repeat(block.lengths)]
    counts = np.bincount(training_bigrams, minlength=len(block.words))
    for tile_id, indices in block.by_tile.items():
        contexts = word_ids[block.contexts[indices]]
        targets = word_ids[block.words[indices]]
        yield message(
            tile_id, row["part"], delta_encode(contexts), targets, counts[indices]
        )


def _merge_bigrams(inbox: Inbox) -> dict:
    """Merge bigram counts, storing repeated bigrams in full. Singletons only need a count per role."""
    block_ids, end_offsets, (contexts, targets, counts) = _joined(inbox)
    contexts, context_roles = pd.factorize(2 * contexts, sort=True)
    targets, target_roles = pd.factorize(2 * targets + 1, sort=True)
    bigram_keys, bigram_indices = np.unique(
        contexts << 32 | targets, return_inverse=True
    )
    counts = np.bincount(bigram_indices, counts).astype(np.int64)

    def get_roles(keys: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [context_roles[keys >> 32], target_roles[keys & 0xFFFFFFFF]]
        )

    singleton_roles, n_singletons = np.unique(
        get_roles(bigram_keys[counts == 1]), return_counts=True
    )
    is_repeated = counts > 1
    roles, role_indices = np.unique(
        get_roles(bigram_keys[is_repeated]), return_inverse=True
    )
    contexts, targets = np.split(role_indices, 2)
    ranks = is_repeated.cumsum() - 1
    indices_by_block = (
        ranks[indices[is_repeated[indices]]]
        for indices in np.split(bigram_indices, end_offsets)
    )
    return {
        "repeated": serialize_arrays(
            delta_encode(roles), delta_encode(contexts), targets, counts[is_repeated]
        ),
        "lone": serialize_arrays(delta_encode(singleton_roles), n_singletons),
        "blocks": encode_routing_table(dict(zip(block_ids, indices_by_block))),
        "times_seen": serialize_arrays(
            end_offsets, np.minimum(counts, 2)[bigram_indices]
        ),
    }


def _joined(inbox: Inbox) -> tuple[list[int], np.ndarray, list[np.ndarray]]:
    """Drain the inbox and return the sender IDs, their end offsets and the concatenated columns.

    The first column must be delta-encoded and is returned decoded.
    """
    senders, (delta_column, *other_columns) = list(inbox), zip(*inbox.values())
    inbox.clear()
    columns = [
        np.concatenate([deltas.cumsum() for deltas in delta_column]),
        *map(np.concatenate, other_columns),
    ]
    return senders, np.cumsum([len(deltas) for deltas in delta_column]), columns
