"""A DataFrame-backed Bloom filter for map-side filtering on key sets too large to broadcast."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.sql import Sql
from wordweir.session import materialize

MAX_BLOOM_BYTES_CONF = "spark.wordweir.maxBloomBytes"

_DEFAULT_MAX_BYTES = 256 << 20
# Gives a false positive rate of about 1 in 250.
_BITS_PER_KEY = 16
_MAX_HASH_FUNCTIONS = 6
# Pack many words into each row to amortize the per-row broadcast overhead.
_WORDS_PER_BLOCK = 32


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that is probed with a single broadcast join.

    Each key sets a few bits of one 64-bit word. The table size is capped by
    ``MAX_BLOOM_BYTES_CONF``. Adding keys beyond that capacity only raises the false positive rate,
    to about 1 in 6 at four bits per key. There are no false negatives.
    """

    blocks: DataFrame
    on: list[str]
    n_blocks: int
    n_bits_set: int

    @classmethod
    def of(cls, keys: DataFrame, on: list[str], n_keys: int) -> Self:
        """Build a filter over the ``on`` columns, sized for about ``n_keys`` distinct keys."""
        n_bits, n_blocks = _compute_filter_size(keys, _BITS_PER_KEY * n_keys)
        n_bits_set = min(
            max(round(0.6 * n_bits / max(n_keys, 1)), 1), _MAX_HASH_FUNCTIONS
        )
        return cls(
            _build_blocks(keys, _hash_position_exprs(on, n_blocks, n_bits_set)),
            on,
            n_blocks,
            n_bits_set,
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives.

        The key columns must have the same types as those the filter was built from.
        """
        return self._where(df, "IS TRUE")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent: the complement of ``suspects``."""
        return self._where(df, "IS NOT TRUE")

    def _where(self, df: DataFrame, truth_test: Sql) -> DataFrame:
        hashed = with_columns(
            df, **_hash_position_exprs(self.on, self.n_blocks, self.n_bits_set)
        )
        joined = hashed.join(broadcast(self.blocks), "_block", "left")
        return joined.filter(f"(_words[_word] & _bits = _bits) {truth_test}").select(
            *df.columns
        )


def with_key_bits(
    df: DataFrame, table: DataFrame, on: list[str], n_keys: int, bitmask_column: str
) -> DataFrame:
    """Add ``bitmask_column`` to ``df``: the bitwise OR of its values in ``table`` for each key.

    Keys are hashed to the words of a broadcast table capped by ``MAX_BLOOM_BYTES_CONF``, so
    collisions may set extra bits.
    """
    _, n_blocks = _compute_filter_size(table, 64 * n_keys)
    position_exprs = _hash_position_exprs(on, n_blocks, 1)
    blocks = broadcast(_build_blocks(table, position_exprs | {"_bits": bitmask_column}))
    joined = with_columns(df, **position_exprs).join(blocks, "_block", "left")
    return joined.selectExpr(
        *df.columns, f"coalesce(_words[_word], 0) AS {bitmask_column}"
    )


def _compute_filter_size(keys: DataFrame, requested_bits: int) -> tuple[int, int]:
    """Return the filter's bit count and block count, capped by the configured size limit."""
    max_bits = 8 * int(
        keys.sparkSession.conf.get(MAX_BLOOM_BYTES_CONF, str(_DEFAULT_MAX_BYTES))
    )
    n_bits = min(requested_bits, max_bits)
    return n_bits, max(n_bits // (64 * _WORDS_PER_BLOCK), 1)


def _build_blocks(keys: DataFrame, position_exprs: dict[str, Sql]) -> DataFrame:
    word_exprs = (f"bit_or(if(_word = {i}, _bits, 0))" for i in range(_WORDS_PER_BLOCK))
    hashed = with_columns(keys, **position_exprs)
    return materialize(
        aggregate_by(hashed, ["_block"], _words=f"array({', '.join(word_exprs)})")
    )


def _hash_position_exprs(
    on: list[str], n_blocks: int, n_bits_set: int
) -> dict[str, Sql]:
    """Return expressions for a key's block index, word index within the block, and bitmask."""
    block_hash, word_hash = (f"xxhash64({seed}, {', '.join(on)})" for seed in (1, 2))
    shifts = (
        f"int(shiftright({word_hash}, {6 * i}) & 63)" for i in range(1, n_bits_set + 1)
    )
    return {
        "_block": f"pmod({block_hash}, {n_blocks})",
        "_word": f"int(pmod({word_hash}, {_WORDS_PER_BLOCK}))",
        "_bits": " | ".join(f"shiftleft(1L, {shift})" for shift in shifts),
    }
