"""Running aggregates, ranks and top-k without sorting a whole group in one task.

An ``order`` argument is a list of SQL expressions, each of which may end in ``DESC``.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.sql import Sql
from wordweir.session import materialize, run_with_metrics

# For k up to this limit, a single task merges the top rows of every partition.
_MAX_TAKE_ORDERED_ROWS = 1_000
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def add_running_aggregates(
    df: DataFrame, keys: list[str], order: list[Sql], /, **aggregates: tuple[str, Sql]
) -> DataFrame:
    """Add a running ``sum``, ``min`` or ``max`` over the preceding rows with the same key.

    Rows are range-partitioned into similarly sized blocks, so a hot key spans many blocks. A window
    aggregate runs within each block and is merged with the carry from the key's preceding blocks.
    Keys must not be null, and ``order`` should have few ties, since tied rows can't be split across
    blocks. With no preceding rows, ``sum`` is 0 and ``min`` and ``max`` are null.
    """

    def build_preceding_window(partition_by: list[str], order_by: list[Sql]) -> Sql:
        return f"""OVER (PARTITION BY {", ".join(partition_by)} ORDER BY {", ".join(order_by)}
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    block_keys = [*keys, "_block"]
    carry_window = build_preceding_window(keys, ["_block"])
    block_aggs, carry_exprs, merged_exprs = {}, [], []
    for name, (agg_func, value_expr) in aggregates.items():
        block_aggs[name] = f"{agg_func}({value_expr})"
        carry_exprs.append(f"{agg_func}({name}) {carry_window} AS _carried_{name}")
        local_expr = f"{block_aggs[name]} {build_preceding_window(block_keys, order)}"
        merged_exprs.append(
            _MERGE_EXPRESSIONS[agg_func].format(local_expr, f"_carried_{name}")
            + f" AS {name}"
        )

    partitioned = _range_partition(df, [*keys, *order])
    carries = (
        aggregate_by(partitioned, block_keys, **block_aggs)
        .selectExpr(
            *block_keys, *carry_exprs, f"count(*) {carry_window} > 0 AS _continues"
        )
        .filter("_continues")
    )
    # Only a block's first key can appear in earlier blocks, so each block has at most one carry.
    joined = partitioned.join(broadcast(carries), block_keys, "left")
    return joined.selectExpr(*df.columns, *merged_exprs)


def add_row_numbers(df: DataFrame, order: list[Sql], column_name: str) -> DataFrame:
    """Add 1-based row numbers using a distributed sort, collecting only one count per block."""
    partitioned = _range_partition(
        df, order, _row=f"monotonically_increasing_id() & {_PARTITION_ROW_MASK}"
    )
    block_sizes = dict(partitioned.groupBy("_block").count().collect())
    offsets = accumulate(
        (block_sizes.get(i, 0) for i in range(max(block_sizes, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(map(str, offsets))})[_block]"
    return partitioned.selectExpr(*df.columns, f"{offset_expr} + _row AS {column_name}")


def top(df: DataFrame, order: list[Sql], k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based ``rank_no``."""
    if k <= _MAX_TAKE_ORDERED_ROWS:
        top_rows = _sort_rows(df, order).limit(k)
        return with_columns(
            top_rows, rank_no=f"row_number() OVER (ORDER BY {', '.join(order)})"
        )
    top_rows = add_row_numbers(df, order, "rank_no").filter(f"rank_no <= {k}")
    return with_columns(top_rows, rank_no="int(rank_no)")


def top_k_by_count(
    df: DataFrame, count_column: str, tiebreakers: list[Sql], k: int
) -> DataFrame:
    """Return the top ``k`` rows by count, sorting only those at or above the ``k``-th highest.

    The threshold comes from a histogram, which is small enough to collect: the number of distinct
    counts is on the order of the square root of their sum.
    """
    if k > _MAX_TAKE_ORDERED_ROWS:
        df, metrics = run_with_metrics(materialize, df, n_rows="count(*)")
        if metrics["n_rows"] > k:
            histogram = sorted(df.groupBy(count_column).count().collect(), reverse=True)
            cumulative_rows = accumulate(n_rows for _, n_rows in histogram)
            threshold = next(
                value
                for (value, _), total in zip(histogram, cumulative_rows)
                if total >= k
            )
            df = df.filter(f"{count_column} >= {threshold}")
    return top(df, [f"{count_column} DESC", *tiebreakers], k)


def top_k_per_group(
    df: DataFrame, keys: list[str], order: list[Sql], k: int | Sql
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so a skewed group shuffles only ``k`` rows per input partition. A ``k`` read
    from a column may vary by group, and is applied only after the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return with_columns(df, rank_no=rank_expr).filter(f"rank_no <= {k}")


def _range_partition(df: DataFrame, order: list[Sql], /, **columns: Sql) -> DataFrame:
    """Sort and materialize ``df``, adding each row's range partition ID as ``_block``."""
    return materialize(
        with_columns(_sort_rows(df, order), _block="spark_partition_id()", **columns)
    )


def _sort_rows(df: DataFrame, order: list[Sql]) -> DataFrame:
    sort_columns = [F.expr(expr.removesuffix(" DESC")) for expr in order]
    return df.orderBy(
        sort_columns, ascending=[not expr.endswith(" DESC") for expr in order]
    )
