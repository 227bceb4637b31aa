"""Message passing over bucketed tables with one row of arrays per logical partition (``part``).

An iterative job over billions of small records can't afford to shuffle them all on every iteration.
They are written once, bucketed by ``part``, and each iteration is a cogroup that shuffles only the
messages.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordweir.llm.blocks import Batches, map_batches
from wordweir.llm.parcels import pack, unpack
from wordweir.session import new_workspace_path

MESSAGE_SCHEMA = "part long, sender long, columns binary"
# A partition's incoming messages, keyed by sender in ascending order, with one message per sender.
Inbox = dict[int, list[np.ndarray]]
Rows = Iterator[dict]

# Rows are megabytes in size, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def serialize_arrays(*columns: np.ndarray) -> bytes:
    """Serialize arrays of any dtype and length into one compressed binary value."""
    columns = [
        _downcast_integers(column) if column.dtype.kind == "i" else column
        for column in columns
    ]
    return (
        "".join(column.dtype.char for column in columns).encode()
        + b" "
        + pack(*columns)
    )


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Decode the output of ``serialize_arrays``, widening signed integers to 64 bits."""
    dtype_codes, _, packed = payload.partition(b" ")
    columns = unpack(packed, *dtype_codes.decode())
    return [
        column.astype(np.int64) if column.dtype.kind == "i" else column
        for column in columns
    ]


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode ``values`` so that sorted input compresses well. Decode with ``cumsum``."""
    return np.diff(values, prepend=values.dtype.type(0))


def message(part: int, sender: int, *columns: np.ndarray) -> dict:
    return {"part": part, "sender": sender, "columns": serialize_arrays(*columns)}


def encode_routing_table(indices_by_part: dict[int, np.ndarray]) -> bytes:
    """Serialize which indices of a partition's arrays each other partition references."""
    sizes = np.array([len(indices) for indices in indices_by_part.values()], np.int64)
    flat_indices = np.concatenate([sizes[:0], *indices_by_part.values()])
    return serialize_arrays(
        np.array(list(indices_by_part), np.int64), sizes, delta_encode(flat_indices)
    )


def decode_routing_table(payload: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Decode the output of ``encode_routing_table`` into ``(part, indices)`` pairs.

    Responses sent in the same order as the indices don't need to include keys.
    """
    part_ids, sizes, deltas = deserialize_arrays(payload)
    return zip(part_ids.tolist(), np.split(deltas.cumsum(), sizes.cumsum()))


def store_parts(parts: DataFrame) -> DataFrame:
    """Write partitions to the shared workspace, bucketed by ``part`` so cogroups don't shuffle them."""
    spark = parts.sparkSession
    table_name = f"wordweir_{uuid.uuid4().hex}"
    writer = parts.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "part"
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_workspace_path(spark),
        **_LARGE_ROW_WRITE_OPTIONS,
    )
    stored = spark.table(table_name)
    # The table is external, so dropping it removes only the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return stored


def map_parts(parts: DataFrame, func: Callable[[dict], Rows]) -> DataFrame:
    """Apply ``func`` to each partition and return the messages it emits."""
    arrow_schema = _ddl_to_arrow_schema(MESSAGE_SCHEMA)

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(len(batch)):
                (part,) = batch[i : i + 1].to_pylist()
                yield pa.RecordBatch.from_pylist(list(func(part)), arrow_schema)

    return map_batches(parts, apply, MESSAGE_SCHEMA)


def aggregate_messages(
    messages: DataFrame, func: Callable[[Inbox], dict], schema: str
) -> DataFrame:
    """Aggregate the messages for each ``part`` into one row with the columns of ``schema``."""
    schema = f"part long, {schema}"
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(received: pa.Table) -> pa.Table:
        part = {
            "part": received["part"][0].as_py(),
            **func(_deserialize_inbox(received)),
        }
        return pa.Table.from_pylist([part], arrow_schema)

    return messages.groupBy("part").applyInArrow(apply, schema)


def cogroup_messages(
    parts: DataFrame,
    messages: DataFrame,
    func: Callable[[dict, Inbox], Rows],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each stored partition and its messages, if any, and return the output rows."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(stored: pa.Table, received: pa.Table) -> pa.Table:
        (part,) = stored.to_pylist()
        return pa.Table.from_pylist(
            list(func(part, _deserialize_inbox(received))), arrow_schema
        )

    return (
        parts.groupBy("part")
        .cogroup(messages.groupBy("part"))
        .applyInArrow(apply, schema)
    )


def _deserialize_inbox(messages: pa.Table) -> Inbox:
    sorted_messages = sorted(
        zip(messages["sender"].to_pylist(), messages["columns"].to_pylist())
    )
    return {sender: deserialize_arrays(payload) for sender, payload in sorted_messages}


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    lower_bound = min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
    return values.astype(np.min_scalar_type(lower_bound))


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
