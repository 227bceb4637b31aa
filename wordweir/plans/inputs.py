"""Preprocessed views of the input tables, shared across jobs."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame

from wordweir.operators import documents, mining, queries
from wordweir.operators.matching import match_all_terms
from wordweir.session import new_workspace_path
from wordweir.sources.files import HadoopPath
from wordweir.sources.tables import InputTables, get_max_rows_per_batch
from wordweir.streaming.replay import create_rate_limited_stream

WORKSPACE_CONF = "spark.wordweir.workspace"

_MIN_BATCHES = 3

_log = logging.getLogger(__name__)


class JobInputs(InputTables):
    """The input tables and output workspace for a single job run."""

    @cached_property
    def workspace(self) -> str:
        path = self.spark.conf.get(WORKSPACE_CONF, None) or new_workspace_path(
            self.spark
        )
        if HadoopPath(self.spark, path).holds_files():
            raise ValueError(f"the workspace {path} has been used before")
        _log.info("writing this job's tables to %s", path)
        return path

    @property
    def output(self) -> str:
        return f"{self.workspace}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.workspace}/checkpoint"

    @cached_property
    def analyzer_stop_words(self) -> frozenset[str]:
        return self.stop_words("analyzer")

    def topics(self) -> tuple[DataFrame, DataFrame]:
        """Return the query topic and the document topic as streams."""
        return self.stream("query_messages"), self.stream("document_messages")

    def batch_size(self, name: str) -> int:
        """Return a size that splits a table into several batches, capped at the batch row limit."""
        return min(
            self.read(name).count() // _MIN_BATCHES + 1,
            get_max_rows_per_batch(self.spark),
        )

    def paced(self, name: str) -> DataFrame:
        """Stream a table in several micro-batches, even if it is stored as a single file."""
        return create_rate_limited_stream(
            self.read(name), f"{self.workspace}/{name}", self.batch_size(name)
        )

    def documents(self, *columns: str) -> DataFrame:
        """Return the topic's valid documents with ``msg_id``, ``text`` and ``columns``."""
        return documents.parse_documents(self.read("document_messages"), *columns)

    def tokenized(self, *columns: str) -> DataFrame:
        """Return documents tokenized for term matching: ``msg_id``, ``tokens`` and ``columns``."""
        parsed = self.documents(*(name for name in columns if name != "text"))
        return documents.tokenized(parsed, "msg_id", *columns)

    def sequenced(self, *columns: str) -> DataFrame:
        """Return documents tokenized for clause matching, including the ``sequence`` column."""
        parsed = self.documents(*columns)
        return documents.sequenced(parsed, self.analyzer_stop_words, "msg_id", *columns)

    def registry(self, *columns: str) -> DataFrame:
        """Return the registered queries with ``query_id``, ``terms`` and ``columns``."""
        registry = queries.build_registry(self.read("query_messages"))
        return registry.select("query_id", "terms", *columns)

    def forms(self, *columns: str) -> DataFrame:
        """Return ``query_id``, ``form`` and ``columns`` for registered queries with clauses."""
        forms = queries.compile_forms(self.registry(*columns), self.analyzer_stop_words)
        return queries.filter_nonempty_forms(forms)

    def matches(self, *columns: str) -> DataFrame:
        """Return all-terms matches with ``registered_at``, ``arrived_at`` and doc ``columns``."""
        doc_columns = ["arrived_at", *columns]
        registry = self.registry("registered_at")
        return match_all_terms(
            self.tokenized(*doc_columns),
            registry,
            self.analyzer_stop_words,
            doc_columns,
        )

    def feed(self) -> DataFrame:
        """Return the raw feed lines with their ``status`` and ``text``."""
        return documents.classify_lines(self.read_texts("feed_lines"))

    def corpus(self) -> DataFrame:
        """Return the feed posts tokenized into ``words`` for text mining."""
        return mining.tokenize_corpus(self.feed(), self.stop_words("mining"))

    def texts(self) -> DataFrame:
        """Return the searchable text lines as ``line_id`` and ``text``."""
        return (
            self.read_texts("text_lines")
            .select("line_id", "line_text")
            .toDF("line_id", "text")
        )
