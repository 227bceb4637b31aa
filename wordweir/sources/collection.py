"""Persistent document collection and positional index for ad-hoc search."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import with_columns
from wordweir.functions.text import strip
from wordweir.operators import ranking
from wordweir.sources.lines import read_lines
from wordweir.sources.stored import BatchTable
from wordweir.sources.tables import LINE_SCHEMA

_log = logging.getLogger(__name__)


class PositionalIndex(BatchTable):
    """Persisted output of ``build_inverted_index``, sorted so ``token`` filters avoid a full scan.

    Each file and row group covers a narrow token range. Range partitioning also includes
    ``line_id``, which spreads a frequent token across many files.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "token string, line_id bigint, tf int, positions array<int>, line_length int"
        super().__init__(spark, path, schema)

    def add(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Index a batch of lines with ``line_id`` and ``text`` columns."""
        self.append(
            ranking.build_inverted_index(lines).orderBy("token", "line_id"), batch_id
        )


class DocumentCollection:
    """A collection of single-line documents. The table is created on the first append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = "line_id bigint, file_name string, line_no bigint, text string"
        self._documents = BatchTable(spark, f"{path}/documents", schema)
        self._index = PositionalIndex(spark, f"{path}/index")

    def append(self, lines: DataFrame) -> None:
        """Store each line as a document, trimming leading and trailing whitespace.

        If any incoming ID already exists, all incoming IDs are offset past the current maximum.
        """
        if (
            self._documents.latest()
            and not lines.join(self.read(), "line_id", "semi").isEmpty()
        ):
            id_offset = self._next_id() - lines.selectExpr("min(line_id)").first()[0]
            _log.warning(
                "the collection holds some of these ids; adding %d to all of them",
                id_offset,
            )
            lines = with_columns(lines, line_id=f"line_id + {id_offset}")
        self._documents.append(with_columns(lines, text=strip("line_text")))

    def load(self, path: str) -> int:
        """Append a line table or a directory of text files and return the total document count."""
        self.append(read_lines(self.spark, path, self._next_id()))
        return self.count()

    def add(self, text: str) -> None:
        """Append a single document."""
        self.append(
            self.spark.createDataFrame([(self._next_id(), "", 1, text)], LINE_SCHEMA)
        )

    def read(self) -> DataFrame:
        return self._documents.read()

    def count(self) -> int:
        return self.read().count()

    def index(self) -> DataFrame:
        """Index any document batches that are not yet indexed and return the positional index."""
        for batch in self._documents.batches()[self._index.next_batch_id() :]:
            self._index.add(self._documents.read_batches([batch]), batch.batch_id)
        return self._index.read()

    def search(self, requests: DataFrame, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
        """Search the index for the top ``k`` documents per ``request_id`` and ``search_text``."""
        return ranking.search_index(self.index(), self.count(), requests, k)

    def _next_id(self) -> int:
        return self.read().selectExpr("coalesce(max(line_id) + 1, 0)").first()[0]
