"""Helpers for running NumPy code over a DataFrame in blocks of bounded size."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

Batches = Iterable[pa.RecordBatch]

# Arrays derived from a block use about 30x the memory of its text. A longer text gets its own block.
BLOCK_BYTES = 4 << 20
# Per-row cost on top of the text, so that a block of empty texts is also bounded in size.
_ROW_OVERHEAD_BYTES = 256


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same blocks."""
    return texts.sortWithinPartitions("doc_id", "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a helper column name until it collides with no existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package, making it importable on workers."""
    _add_package_to_worker_path(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply, schema)


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., dict],
    schema: str,
    text_col: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to each block of texts.

    ``func`` receives the texts, with nulls replaced by empty strings, followed by ``extra_cols``.
    No other column leaves the JVM.
    """
    _add_package_to_worker_path(df.sparkSession)

    def apply(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[row_slice] for column in columns]
            for row_slice in _text_slices(columns[0])
        )
        results = [pa.record_batch(func(*block)).to_struct_array() for block in blocks]
        _release_memory()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so that filtering on one result doesn't evaluate the UDF twice.
    batch_udf = arrow_udf(apply, schema).asNondeterministic()
    result_col = unique_column_name(df, "_results")
    df = df.withColumn(
        result_col,
        batch_udf(coalesce(col(text_col).cast("string"), lit("")), *extra_cols),
    )
    fields = df.schema[result_col].dataType.names
    return df.withColumns({field: col(result_col)[field] for field in fields}).drop(
        result_col
    )


def iter_text_blocks(
    batches: Batches, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``limit`` bytes in their ``text`` column."""
    for batch in batches:
        for row_slice in _text_slices(batch["text"], limit):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        elif pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into balanced slices, each weighing at most ``limit`` plus its last item."""
    total = max(int(weights.sum()), 1)
    slice_ids = (np.cumsum(weights) - weights) * -(-total // limit) // total
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def _text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> list[slice]:
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES, limit
    )


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS.

    Workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's driver-side location to the workers' PYTHONPATH, in case it isn't installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
