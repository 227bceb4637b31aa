"""Fixed-size sketches that summarize the rows of a partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def find_frequent_items(df: DataFrame, capacity: int) -> DataFrame:
    """Return up to ``capacity`` frequent ``item`` values per partition, with their count ``n``.

    Uses the Misra-Gries algorithm. Each count is underestimated by at most ``1 / capacity`` of the
    partition's rows, which also bounds the true count of any omitted item. Items are omitted only
    when the sketch is full.
    """

    def merge_sketches(sketches: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(sketches).group_by("item", use_threads=False)
        sums = grouped.aggregate([("n", "sum"), ("credit", "sum")])
        counters = sums["credit_sum"].to_numpy()
        sorted_indices = np.argsort(-counters, kind="stable")
        decrement = counters[sorted_indices[capacity:]].max(initial=0)
        merged = pa.table(
            {"item": sums["item"], "n": sums["n_sum"], "credit": counters - decrement}
        )
        return merged.take(sorted_indices[:capacity])

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = []
        for batch in batches:
            ones = np.ones(len(batch), np.int64)
            sketches.append(
                pa.table({"item": batch["item"], "n": ones, "credit": ones})
            )
            if sum(map(len, sketches)) > 4 * capacity:
                sketches = [merge_sketches(sketches)]
        if sketches:
            yield from merge_sketches(sketches).drop_columns("credit").to_batches()

    return df.select("item").mapInArrow(sketch_partition, "item string, n long")
