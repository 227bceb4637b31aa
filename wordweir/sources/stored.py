"""Output tables with idempotent writes, stored as plain Parquet or text that any reader can load.

Each batch is written to a hidden staging directory and committed by renaming it. A committed batch
is never rewritten, and no data is deleted or overwritten. A table supports one writer at a time
and, like streaming checkpoints, requires storage with atomic renames.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordweir.frames import Transform, empty_df, with_columns
from wordweir.functions.sql import Sql
from wordweir.session import mark_materialized, materialize, write_and_read
from wordweir.sources.files import HadoopPath

# Directory for replaced batches, which are hidden from readers and kept until manually removed.
SUPERSEDED = "_superseded"
# Writer options for tables with many repeated strings. Parquet dictionary-encodes a column only
# until its dictionary page is full, which is 1 MB by default.
REPEATED_TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 16 << 20,
}

_COMMITTED = "_committed"
_MAX_READ_ATTEMPTS = 20
_RETRY_DELAY_SECONDS = 0.5


class Batch(NamedTuple):
    batch_id: int
    label: str = ""

    @property
    def folder(self) -> str:
        return f"batch={self.batch_id:08d}-{self.label}".removesuffix("-")


class BatchTable:
    """An append-only table with a directory per batch. ``options`` are passed to Spark's writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        **options,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._options = options
        self._location = HadoopPath(spark, self.path)

    def batches(self) -> list[Batch]:
        return _list_batches(self._location)

    def latest(self) -> list[Batch]:
        """Return a list containing the latest batch, or an empty list if there is none."""
        return self.batches()[-1:]

    def next_batch_id(self) -> int:
        return max((batch.batch_id + 1 for batch in self.latest()), default=0)

    def append(
        self, df: DataFrame, batch_id: int | None = None, label: str = ""
    ) -> Batch:
        """Write a batch (by default the next one), unless it already exists under any label."""
        batch = Batch(self.next_batch_id() if batch_id is None else batch_id, label)
        if label:
            batch = next(
                (b for b in self.batches() if b.batch_id == batch.batch_id), batch
            )
        if not self._location.has_child(batch.folder):
            staging_dir = _new_staging_name()
            writer = df.selectExpr(*self.schema.names).write
            writer.save(f"{self.path}/{staging_dir}", self._format, **self._options)
            self._location.rename_child(staging_dir, batch.folder)
        return batch

    def append_and_read(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch and read it back, so that a retry returns the same rows."""
        return self.read_batches([self.append(df, batch_id)])

    def read(self) -> DataFrame:
        return self.read_batches(self.batches())

    def read_batches(self, batches: list[Batch]) -> DataFrame:
        if not batches:
            return empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{batch.folder}" for batch in batches]
        options = {"basePath": self.path} if "partitionBy" in self._options else {}
        df = self.spark.read.load(paths, self._format, self.schema, **options)
        return mark_materialized(df.selectExpr(*self.schema.names))


class SnapshotTable:
    """A table that each write replaces. Its directory exposes the latest committed snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        **options,
    ):
        self._editions = BatchTable(spark, path, schema, file_format, **options)
        self._location = HadoopPath(spark, path)

    def replace(self, df: DataFrame) -> DataFrame:
        snapshot = self._editions.append(df)
        for source, target in _plan_supersede_moves(
            self._location, ".", snapshot.batch_id
        ):
            self._location.rename_child(source, target)
        return self._editions.read_batches([snapshot])

    def read(self) -> DataFrame:
        return self._editions.read_batches(self._editions.latest())

    def folder(self) -> str:
        """Return the directory of the current snapshot."""
        return f"{self._editions.path}/{self._editions.latest()[0].folder}"


class PartitionedTable:
    """A Hive-style partitioned Parquet table where a batch touches only the partitions it changes.

    ``partitions`` maps each partition column, declared with its type, to the SQL expression that
    computes it. Files are sorted by ``order``, so that filters on those columns can use Parquet
    statistics to skip data. ``options`` are passed to Spark's writer.

    After a batch is committed, its files are moved into their partitions one directory at a time.
    Batch IDs must increase, and an interrupted batch must be retried before the next one starts,
    which Structured Streaming does automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitions: dict[str, Sql],
        order: Sequence[str] = (),
        **options,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._partitions = {
            column.split()[0]: expr for column, expr in partitions.items()
        }
        derived_columns = [
            column
            for column in partitions
            if column.split()[0] not in self.schema.names
        ]
        self._stored_schema = ", ".join([schema, *derived_columns, "batch bigint"])
        self._order = order
        self._options = options
        self._location = HadoopPath(spark, self.path)

    def read(
        self,
        folders: Iterable[str] | None = None,
        before: int | None = None,
        where: Sql = "",
    ) -> DataFrame:
        """Read all or the given partitions, optionally only from batch IDs below ``before``.

        The ``where`` predicate may reference partition columns, which enables partition pruning.
        """
        existing_folders = self.existing(["."] if folders is None else folders)
        if not existing_folders:
            return empty_df(self.spark, self.schema)
        # Escape the closing brace, the only glob metacharacter that a partition name can contain.
        paths = [
            f"{self.path}/{folder.replace('}', r'\}')}" for folder in existing_folders
        ]
        df = self.spark.read.load(
            paths, "parquet", self._stored_schema, basePath=self.path
        )
        as_of_df = df if before is None else df.filter(f"batch < {before}")
        filtered_df = as_of_df.filter(where) if where else as_of_df
        return mark_materialized(filtered_df.selectExpr(*self.schema.names))

    def read_between_batches(
        self, transform: Transform, scan: Callable[[], DataFrame] | None = None
    ) -> DataFrame:
        """Materialize ``transform`` over a consistent snapshot while a writer may be running.

        Reads the whole table unless ``scan`` is given. Retries if a batch moves files during the
        read, since that could cause missing rows or an error.
        """
        for _ in range(_MAX_READ_ATTEMPTS):
            _, has_pending_moves = progress = self._progress()
            if has_pending_moves:
                time.sleep(_RETRY_DELAY_SECONDS)
                continue
            try:
                result = write_and_read(transform((scan or self.read)()).select("*"))
                if self._progress() == progress:
                    return result
            except (PySparkException, Py4JJavaError):
                if self._progress() == progress:
                    raise
        raise TimeoutError(f"{self.path} is never between two batches for long enough")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a batch's rows. It must be the latest batch unless the table is append-only."""
        return self.read(
            f"{folder}/{Batch(batch_id).folder}" for folder in self.written_by(batch_id)
        )

    def existing(self, folders: Iterable[str]) -> list[str]:
        return [folder for folder in folders if self._location.has_child(folder)]

    def written_by(self, batch_id: int) -> list[str]:
        """Return the partition directories that a committed batch wrote to."""
        return self._moves(batch_id)["written"]

    def folder_of(self, *values: object) -> str:
        return "/".join(map(self._location.partition_name, self._partitions, values))

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the partition directories that the rows of ``df`` belong to."""
        partition_values = (
            df.selectExpr(*self._partitions.values()).distinct().collect()
        )
        return sorted({self.folder_of(*row) for row in partition_values})

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files while splitting large partitions."""
        with_partition_cols = with_columns(
            df.select(self.schema.names), **self._partitions
        )
        return with_partition_cols.hint("rebalance", *self._partitions)

    def append(
        self, df: DataFrame, batch_id: int, replacing: Collection[str] = ()
    ) -> None:
        """Append a batch, superseding all existing rows in the ``replacing`` partitions."""
        if self.finish(batch_id):
            return
        staging_dir = _new_staging_name()
        with_partition_cols = with_columns(
            df.selectExpr(*self.schema.names), **self._partitions
        )
        sorted_df = with_partition_cols.sortWithinPartitions(
            *self._partitions, *self._order
        )
        writer = sorted_df.write.options(**self._options)
        writer.parquet(f"{self.path}/{staging_dir}", partitionBy=list(self._partitions))
        written_folders = self._location.folders(
            staging_dir, [f"{name}=*" for name in self._partitions]
        )
        manifest = json.dumps({"written": written_folders, "replaced": list(replacing)})
        self._location.write_text(f"{staging_dir}/_moves", manifest)
        self._location.rename_child(staging_dir, _committed(batch_id))
        self.finish(batch_id)

    def append_and_read(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and read it back, so that a retry returns the same rows."""
        self.append(df, batch_id)
        return self.read_batch(batch_id)

    def merge(self, df: DataFrame, batch_id: int, merge_fn: Transform) -> None:
        """Upsert ``df``, rewriting affected partitions with ``merge_fn`` over old and new rows."""
        if self.finish(batch_id):
            return
        changes = materialize(merge_fn(df).select(self.schema.names))
        affected_folders = self.folders_of(changes)
        if self.existing(affected_folders):
            changes = merge_fn(self.read(affected_folders).union(changes))
        self.append(self.gathered(changes), batch_id, replacing=affected_folders)

    def finish(self, batch_id: int) -> bool:
        """Return whether a batch was committed, and if so complete its pending file moves."""
        if not self._location.has_child(_committed(batch_id)):
            return False
        for source, target in self._due_moves(batch_id):
            self._location.rename_child(source, target)
        return True

    def _due_moves(self, batch_id: int) -> Iterator[tuple[str, str]]:
        manifest = self._moves(batch_id)
        replaced_folders = set(manifest["replaced"])
        for folder in sorted(replaced_folders.union(manifest["written"])):
            if folder in replaced_folders:
                yield from _plan_supersede_moves(self._location, folder, batch_id)
            if self._location.has_child(
                pending_dir := f"{_committed(batch_id)}/{folder}"
            ):
                yield pending_dir, f"{folder}/{Batch(batch_id).folder}"

    def _progress(self) -> tuple[int, bool]:
        """Return the latest committed batch ID (-1 if none) and whether it has pending moves."""
        latest_id = max(
            map(int, self._location.children(r"\d+", _COMMITTED)), default=-1
        )
        return latest_id, latest_id >= 0 and any(self._due_moves(latest_id))

    def _moves(self, batch_id: int) -> dict[str, list[str]]:
        return json.loads(self._location.read_text(f"{_committed(batch_id)}/_moves"))


def _new_staging_name() -> str:
    return f"_staging-{uuid.uuid4().hex}"


def _committed(batch_id: int) -> str:
    return f"{_COMMITTED}/{batch_id}"


def _list_batches(table_path: HadoopPath, folder: str = ".") -> list[Batch]:
    names = table_path.children(r"batch=\d+[\w-]*", within=folder)
    parts = (name.removeprefix("batch=").partition("-") for name in names)
    return sorted(Batch(int(batch_id), label) for batch_id, _, label in parts)


def _plan_supersede_moves(
    table_path: HadoopPath, folder: str, batch_id: int
) -> Iterator[tuple[str, str]]:
    """Yield the moves that hide a directory's earlier batches, including from external readers."""
    for batch in _list_batches(table_path, folder):
        if batch.batch_id < batch_id:
            yield f"{folder}/{batch.folder}", f"{SUPERSEDED}/{folder}/{batch.folder}"
