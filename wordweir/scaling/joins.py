"""Joins that broadcast a side if its measured size allows, and salt hot keys otherwise."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wordweir.frames import aggregate_by
from wordweir.functions.sql import Sql, is_in
from wordweir.scaling.bloom import BloomFilter
from wordweir.session import materialize, run_with_metrics

MAX_BROADCAST_BYTES_CONF = "spark.wordweir.maxBroadcastBytes"
ROWS_PER_SALT = "spark.wordweir.rowsPerSalt"
_DEFAULTS = {MAX_BROADCAST_BYTES_CONF: 64 << 20, ROWS_PER_SALT: 20_000}

# A key outside the 10,000 most frequent has under 0.01% of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000
# Approximate rows sampled per salt to estimate key counts. Affects the plan, not the result.
_SAMPLES_PER_SALT = 200
# Up to this many string keys are pushed down as a scan filter; larger sets use a join.
MAX_PUSHDOWN_KEYS = 1_000
# Weights are bucketed on a log scale at this resolution to keep their histogram small.
_BUCKETS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Measured:
    """A DataFrame with a flag indicating whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    facts: dict[str, Any] = field(default_factory=dict)

    def derive(self, rows: DataFrame) -> "Measured":
        """Reuse the broadcast flag for a table at most a small multiple of this one in size."""
        return Measured(rows, self.is_small)

    def reduced(self, rows: DataFrame) -> "Measured":
        """Like ``derive``, but measure ``rows`` if this table is large, since they may be small."""
        return self.derive(rows) if self.is_small else measure(rows)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small."""
        return broadcast(self.rows) if self.is_small else self.rows


def measure(rows: DataFrame, /, **facts: Sql) -> Measured:
    """Materialize ``rows`` and compare their measured size with the broadcast limit.

    ``facts`` are extra bounded-size aggregates to compute in the same pass as ``n_rows``.
    """
    size_expr = f"coalesce(sum({estimate_row_bytes(rows)}), 0)"
    materialized, metrics = run_with_metrics(
        materialize, rows, n_bytes=size_expr, n_rows="count(*)", **facts
    )
    return Measured(
        materialized, can_broadcast(rows.sparkSession, metrics["n_bytes"]), metrics
    )


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and ``n_bytes`` is within the broadcast limit."""
    is_enabled = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return is_enabled and n_bytes <= _get_int_setting(spark, MAX_BROADCAST_BYTES_CONF)


def estimate_row_bytes(rows: DataFrame) -> Sql:
    """Return a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(map(_estimate_column_bytes, rows.schema))


def split_for_broadcast(
    tables: Sequence[Measured], weight: str
) -> list[Sequence[Measured]]:
    """Split ``tables`` into the highest-``weight`` rows that fit in a broadcast, and the rest.

    All tables share one weight threshold. Returns one group of tables for each side of the
    threshold, or a single group if all rows fall on the same side.
    """
    if all(table.is_small for table in tables):
        return [tables]
    spark = tables[0].rows.sparkSession
    materialized = [materialize(table.rows) for table in tables]
    bucket_expr = f"ceil({_BUCKETS_PER_DOUBLING} * log2(greatest({weight}, 1)))"
    row_sizes = (
        rows.selectExpr(
            f"{bucket_expr} AS band",
            f"{i} AS table_no",
            f"{estimate_row_bytes(rows)} AS n",
        )
        for i, rows in enumerate(materialized)
    )
    bucket_sizes = aggregate_by(
        reduce(DataFrame.union, row_sizes), ["band", "table_no"], n_bytes="sum(n)"
    )
    histogram = sorted(bucket_sizes.collect(), reverse=True)
    bytes_by_table = Counter()
    for bucket in histogram:
        bytes_by_table[bucket.table_no] += bucket.n_bytes
        if not can_broadcast(spark, bytes_by_table[bucket.table_no]):
            break
    else:
        return [[Measured(rows, can_broadcast(spark, 0)) for rows in materialized]]
    if bucket.band == histogram[0].band:
        return [[Measured(rows, False) for rows in materialized]]
    is_above_threshold = f"{bucket_expr} > {bucket.band}"
    return [
        [Measured(rows.filter(is_above_threshold), True) for rows in materialized],
        [
            Measured(rows.filter(f"NOT {is_above_threshold}"), False)
            for rows in materialized
        ],
    ]


def lookup_join(
    rows: DataFrame,
    table: Measured,
    on: list[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Use a broadcast join if ``table`` is small, and a salted shuffle join otherwise.

    The salted join reads ``rows`` twice. Set ``costly`` to materialize them first if they are
    expensive to recompute.
    """
    if table.is_small:
        return rows.join(table.join_side(), on, how)
    return salted_join(materialize(rows) if costly else rows, table.rows, on, how)


def semi_join(rows: DataFrame, wanted: Measured, on: list[str]) -> DataFrame:
    """Return the rows whose key is in ``wanted``, dropping most others before any shuffle.

    ``wanted`` must come from ``measure``. A small set of string keys is pushed down as a filter,
    which enables data skipping on a source sorted by that key; with no keys, nothing is read. A
    key set too large to broadcast is first applied as a much smaller Bloom filter.
    """
    keys = wanted.rows.select(on)
    if not wanted.is_small:
        rows = BloomFilter.of(keys, on, wanted.facts["n_rows"]).suspects(rows)
    elif wanted.facts["n_rows"] <= MAX_PUSHDOWN_KEYS and keys.dtypes == [
        (on[0], "string")
    ]:
        return rows.filter(is_in(on[0], {key for (key,) in keys.dropna().collect()}))
    return lookup_join(rows, wanted.derive(keys), on, "semi", costly=True)


def narrowed(rows: DataFrame, table: Measured, on: list[str]) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter before a shuffle join with a large ``table``.

    ``table`` must come from ``measure``.
    """
    if table.is_small or rows.select(on).dtypes != table.rows.select(on).dtypes:
        return rows
    return BloomFilter.of(table.rows, on, table.facts["n_rows"]).suspects(rows)


def filter_by_keys(scan: DataFrame, wanted: Measured, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``wanted``, pushing small key sets down to the scan."""
    keys = [row[0] for row in wanted.rows.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(keys) <= MAX_PUSHDOWN_KEYS:
        return scan.filter(is_in(key, keys))
    return lookup_join(scan, wanted, [key], "semi")


def salted_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Each side's hot-key rows are hashed to a salt and replicated across the other side's salts, so
    every pair of salts forms a distinct join key. Only inner joins salt the right side.
    """
    salt_counts = broadcast(
        _compute_salt_counts(left, right if how == "inner" else right.limit(0), on)
    )

    def add_salts(rows: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        return rows.join(salt_counts, on, "left").selectExpr(
            *rows.columns,
            f"coalesce(pmod(xxhash64({', '.join(rows.columns)}), {own_salt}), 0) AS {own_salt}",
            f"explode(sequence(0, coalesce({other_salt} - 1, 0))) AS {other_salt}",
        )

    salt_columns = ["_left", "_right"]
    salted_right = add_salts(right, "_right", "_left").hint("merge")
    return (
        add_salts(left, "_left", "_right")
        .join(salted_right, on + salt_columns, how)
        .drop(*salt_columns)
    )


def _compute_salt_counts(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Return the number of salts to use on each side for the most frequent keys."""
    spark = left.sparkSession
    rows_per_salt = _get_int_setting(spark, ROWS_PER_SALT)
    samples_per_salt = min(rows_per_salt, _SAMPLES_PER_SALT)
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    salt_counts = aggregate_by(
        keys.sample(samples_per_salt / rows_per_salt, seed=0),
        on,
        _left=f"greatest(ceil(count_if(_is_left) / {samples_per_salt}), 1)",
        _right=f"greatest(ceil(count_if(NOT _is_left) / {samples_per_salt}), 1)",
    )
    return materialize(
        salt_counts.filter("_left + _right > 2")
        .orderBy(expr("-greatest(_left, _right)"))
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            *on,
            f"least(_left, {max_salts}) AS _left",
            f"least(_right, {max_salts}) AS _right",
        )
    )


def _estimate_column_bytes(column: StructField) -> Sql:
    """Estimate a value's size: an 8-byte slot, plus variable-length data and any nested offsets."""
    if isinstance(column.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length({column.name}), 0)"
    if isinstance(column.dataType, ArrayType | MapType | StructType):
        return f"8 + 3 * coalesce(octet_length(string({column.name})), 0)"
    return "8"


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
