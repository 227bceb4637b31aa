"""Shuffle one small record per corpus word without the overhead of one Spark row per record.

Each task partitions a block's records into buckets by key and sends one row per bucket: a packet of
compressed columns. The bucket count scales with the corpus so that each bucket fits in one task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wordweir.llm.arrays import run_offsets
from wordweir.llm.blocks import Batches, map_batches

# Records in columnar form, as arrays of equal length.
Columns = Sequence[np.ndarray]
# Processes one bucket, given its ID and its rows.
BucketFunction = Callable[[int, Iterator[dict]], Batches]

MAX_FAN_OUT_CONF = "spark.wordweir.maxFanOut"
PACKET_SCHEMA = "bucket long, columns binary, onward binary"

_DEFAULT_FAN_OUT = 8192
_RECORDS_PER_STEP = 1_500_000
# Minimum column length at which entropy coding each byte plane separately pays off.
_MIN_VALUES_PER_CODE = 500


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to their buckets, using as many shuffles as needed to avoid tiny packets.

    Partitioning a block into a million buckets at once would create nearly one packet per record.
    Instead, each hop resolves one digit of the bucket ID, with a radix of at most about ``fan_out``,
    and the sender's partition ID fills in the remaining digits. This gives as many relays as buckets
    and keeps routing deterministic across task retries. Records that share a packet and a bucket
    stay together and in order.

    ``wrap`` serializes columns into a packet payload, and ``unwrap`` deserializes it.
    """

    n_buckets: int
    fan_out: int
    wrap: Callable[..., bytes]
    unwrap: Callable[[bytes], Columns]

    @property
    def strides(self) -> list[int]:
        """The number of buckets whose records are still routed together at each hop."""
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.n_buckets)
        radix = ceil(self.n_buckets ** (1 / n_hops))
        return [radix**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def send(self, buckets: np.ndarray, *columns: np.ndarray, hop: int = 0) -> Batches:
        """Yield ``PACKET_SCHEMA`` rows that route each record one hop toward its bucket."""
        buckets, stride, task_context = (
            buckets.astype(np.int64),
            self.strides[hop],
            TaskContext.get(),
        )
        salt = task_context.partitionId() % stride if task_context else 0
        packets = [
            {
                "bucket": prefix * stride + salt,
                "columns": self.wrap(*(column[indices] for column in columns)),
                "onward": pack(buckets[indices]) if stride > 1 else b"",
            }
            for prefix, indices in group_indices_by_bucket(buckets // stride)
        ]
        if packets:
            yield pa.RecordBatch.from_pylist(packets)

    def deliver(
        self, parcels: DataFrame, func: BucketFunction, schema: str
    ) -> DataFrame:
        """Shuffle packets to their destination buckets and stream each bucket through ``func``."""
        for hop in range(1, len(self.strides)):
            parcels = map_buckets(parcels, partial(self._relay, hop), PACKET_SCHEMA)
        return map_buckets(parcels, func, schema)

    def _relay(self, hop: int, _relay_id: int, parcels: Iterator[dict]) -> Batches:
        decoded = (
            [*unpack(row["onward"], np.int64), *self.unwrap(row["columns"])]
            for row in parcels
        )
        for buckets, *columns in coalesce_parts(decoded):
            yield from self.send(buckets, *columns, hop=hop)


def get_max_fan_out(spark: SparkSession) -> int:
    """Return the maximum number of buckets that a block may be partitioned into in one hop."""
    return max(int(spark.conf.get(MAX_FAN_OUT_CONF, str(_DEFAULT_FAN_OUT))), 2)


def coalesce_parts(parts: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate parts into batches of bounded size, without splitting any part."""
    buffer, n_records = [], 0

    def flush() -> Columns:
        columns = list(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return columns

    for part in parts:
        buffer.append(part)
        n_records += len(part[0])
        if n_records >= _RECORDS_PER_STEP:
            yield flush()
            n_records = 0
    if buffer:
        yield flush()


def estimate_bucket_count(texts: DataFrame, bytes_per_bucket: int) -> int:
    """Estimate the bucket count from the size of ``text``, with at least one per shuffle partition."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    return max(-(-total_bytes // bytes_per_bucket), _get_shuffle_partitions(texts))


def group_indices_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty bucket with the indices of its records, in input order."""
    sort_keys = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    for start, end in pairwise(run_offsets(sort_keys[order]).tolist()):
        yield int(buckets[order[start]]), order[start:end]


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns one byte plane at a time, so most high-order bytes take almost no space."""
    lengths = np.array([len(column) for column in columns], np.uint32)
    total_bytes = sum(column.nbytes for column in (lengths, *columns))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(total_bytes)
    chunks = [compressor.compress(lengths.tobytes())]
    for column in columns:
        byte_planes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        )
        if len(column) < _MIN_VALUES_PER_CODE:
            chunks.append(compressor.compress(byte_planes.tobytes()))
            continue
        for plane in byte_planes:
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            chunks.append(compressor.compress(plane.tobytes()))
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes, *dtypes: type) -> list[np.ndarray]:
    """Decompress the output of ``pack`` into columns of the given dtypes."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    offset, columns = 4 * len(dtypes), []
    for length, dtype in zip(
        data[:offset].view(np.uint32).tolist(), map(np.dtype, dtypes)
    ):
        byte_planes = data[offset : offset + length * dtype.itemsize].reshape(
            dtype.itemsize, length
        )
        columns.append(byte_planes.T.flatten().view(dtype))
        offset += byte_planes.size
    return columns


def map_buckets(parcels: DataFrame, func: BucketFunction, schema: str) -> DataFrame:
    """Shuffle rows by ``bucket`` and call ``func`` with each bucket's ID and row iterator."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for start in range(0, len(batch), 64):
            yield from batch[start : start + 64].to_pylist()

    def apply(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in iter_rows(batch))
        for bucket, bucket_rows in groupby(rows, itemgetter("bucket")):
            yield from func(bucket, bucket_rows)

    # Assign buckets round-robin, because hash partitioning so few keys would cause heavy skew.
    partitioned = parcels.repartitionById(
        _get_shuffle_partitions(parcels), parcels["bucket"].cast("int")
    )
    return map_batches(partitioned.sortWithinPartitions("bucket"), apply, schema)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
