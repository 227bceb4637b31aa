"""Schemas and readers for the raw input tables, each a single Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wordweir.frames import repartition_small_input
from wordweir.functions.sql import quote
from wordweir.sources.files import HadoopPath

MESSAGE_SCHEMA = (
    "msg_id bigint, topic string, partition_no int, msg_offset bigint, msg_key string, "
    "payload string, arrived_at timestamp"
)
LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
SCHEMAS = {
    "document_messages": MESSAGE_SCHEMA,
    "multilingual_messages": MESSAGE_SCHEMA,
    "query_messages": MESSAGE_SCHEMA,
    "feed_lines": LINE_SCHEMA,
    "text_lines": LINE_SCHEMA,
    "user_actions": (
        "action_id bigint, user_id string, action_kind string, input_text string, "
        "published boolean, acted_at timestamp"
    ),
    "search_requests": "request_id bigint, search_text string",
    "watch_phrases": "phrase_no bigint, phrase string",
    "clause_queries": (
        "query_no bigint, clauses array<struct<occur string, kind string, operand string, "
        "upper_operand string, distance int, inclusive boolean>>, registered_at timestamp"
    ),
    "query_strings": "string_no bigint, query_text string",
    "worker_log": (
        "entry_id bigint, run_id bigint, engine string, worker_id bigint, source_name string, "
        "msg_id bigint, handled_at timestamp"
    ),
    "throughput_samples": (
        "sample_id bigint, trial_id bigint, engine string, n_queries int, sample_text string"
    ),
    "stop_words": "word string, list_name string",
    "documents": "doc_id bigint, text string, lang string",
}

# Stop words are inlined as literals in query plans, so each list must stay small.
MAX_STOP_WORDS = 10_000
# Cap the micro-batch size so that a file backlog doesn't exceed cluster capacity.
_BATCH_BYTES_PER_CORE = 512 << 20
_BATCH_ROWS_PER_CORE = 250_000
# By default Spark silently skips files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "1000000d"


class InputTables:
    """Reader for a directory of input tables stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_texts(self, name: str, *keys: str) -> DataFrame:
        """Read a table with expensive-to-process rows, repartitioning if small to use all cores."""
        return repartition_small_input(self.read(name), *keys)

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self._path(name), SCHEMAS[name])

    def stop_words(self, list_name: str) -> frozenset[str]:
        """Load a stop word list: ``analyzer`` (words ignored during matching) or ``mining``."""
        words_df = self.read("stop_words").filter(f"list_name = {quote(list_name)}")
        rows = words_df.take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"stop word list {list_name!r} has over {MAX_STOP_WORDS} entries"
            )
        return frozenset(row.word for row in rows)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes files of any age in bounded micro-batches."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    n_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", n_cores * _BATCH_BYTES_PER_CORE)


def get_max_rows_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of messages per micro-batch, scaled to the cluster size."""
    return spark.sparkContext.defaultParallelism * _BATCH_ROWS_PER_CORE


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a directory starting from its oldest file."""
    reader = build_file_stream_reader(spark, files_per_batch).schema(schema)
    if HadoopPath(spark, path).is_file():
        # File streams accept only directories and globs, so wrap the file name in glob braces.
        parent_dir, separator, file_name = path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
    return reader.option("recursiveFileLookup", True).parquet(path)
