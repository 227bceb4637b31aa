"""Jobs that load, index and run ranked search over a stored collection of text lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wordweir.operators import ranking
from wordweir.plans.inputs import JobInputs
from wordweir.sources.collection import DocumentCollection, PositionalIndex
from wordweir.streaming.counters import TermStatistics

_log = logging.getLogger(__name__)


def load_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the collection from the first text file, append the others and read it back."""
    inputs = JobInputs(spark, data_dir)
    lines = inputs.read("text_lines")
    is_first_file = lines.file_name == lines.selectExpr("min(file_name)").first()[0]
    collection = DocumentCollection(spark, inputs.output)
    collection.append(lines.filter(is_first_file))
    collection.append(lines.filter(~is_first_file))
    _log.info("the collection holds %d documents", collection.count())
    return collection.read()


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text files and return the number of documents in the collection."""
    return load_text_index(spark, data_dir).selectExpr("count(*) AS n_documents")


def build_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a positional index of the lines, sorted by token, and read it back."""
    inputs = JobInputs(spark, data_dir)
    index = PositionalIndex(spark, inputs.output)
    index.add(inputs.texts())
    return index.read()


def search_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant lines for each search request."""
    inputs = JobInputs(spark, data_dir)
    return ranking.search(inputs.texts(), inputs.read("search_requests"))


def search_stored_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and index the lines as a collection, then run the search requests against the index."""
    inputs = JobInputs(spark, data_dir)
    collection = DocumentCollection(spark, inputs.output)
    collection.append(inputs.read_texts("text_lines"))
    return collection.search(inputs.read("search_requests"))


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines and return each token's counts and inverse document frequency."""
    inputs = JobInputs(spark, data_dir)
    statistics = TermStatistics(spark, inputs.output)
    return statistics.run(
        inputs.stream("text_lines"), checkpoint=inputs.checkpoint
    ).report()
