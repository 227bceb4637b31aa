"""Jobs for message ingestion and export: feed files, topics, parsing and text analysis."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import with_columns
from wordweir.functions import word_break
from wordweir.operators import documents, estimates, records
from wordweir.plans.inputs import JobInputs
from wordweir.sources import file_jobs
from wordweir.sources.loading import FileLoader
from wordweir.sources.topics import FolderTopic
from wordweir.streaming.counters import DuplicateCounter
from wordweir.streaming.feeds import FeedIngestor, TopicDump


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feed lines as valid posts, malformed lines or lines with no text."""
    inputs = JobInputs(spark, data_dir)
    return file_jobs.read_posts(inputs.read_texts("feed_lines"), inputs.output)


def harvest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and publish the English messages that have a text field."""
    inputs = JobInputs(spark, data_dir)
    topic = FolderTopic(spark, f"{inputs.output}/documents")
    FeedIngestor(spark, topic=topic).run(
        inputs.stream("feed_lines"), checkpoint=inputs.checkpoint
    )
    return topic.read().select("line_id", "file_name", "payload")


def sample_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of the feed posts and write it as a replay file."""
    inputs = JobInputs(spark, data_dir)
    sample = file_jobs.sample_posts(inputs.read("feed_lines"), inputs.output)
    return sample.select("line_id", "file_name", "line_text")


def publish_file_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all feed lines to the document topic in chunks and read the topic back."""
    inputs = JobInputs(spark, data_dir)
    topic = FolderTopic(spark, f"{inputs.output}/documents")
    lines = with_columns(
        inputs.read("feed_lines"), payload=records.line_to_payload("line_text")
    )
    topic.publish(lines, load_id="feed_lines")
    return topic.read().select(
        "line_id",
        "file_name",
        "chunk_no",
        "topic",
        "partition_no",
        "msg_offset",
        "payload",
    )


def publish_files_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed files incrementally, then run a full reload and retry that reload."""
    inputs = JobInputs(spark, data_dir)
    topic = FolderTopic(spark, f"{inputs.output}/documents")
    loader = FileLoader(topic, f"{inputs.output}/ledger")
    lines = inputs.read("feed_lines")
    first_file_lines = lines.filter(
        lines.file_name == lines.selectExpr("min(file_name)").first()[0]
    )
    for load_no, available_lines in (
        (1, first_file_lines),
        (1, lines),
        (2, lines),
        (2, lines),
    ):
        loader.publish(available_lines, load_no)
    lineage_columns = ["load_no", "line_id", "file_name", "chunk_no"]
    return topic.read().select(
        *lineage_columns, "msg_id", "partition_no", "msg_offset", "payload"
    )


def dump_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the document topic from the earliest offset and export each record as text."""
    inputs = JobInputs(spark, data_dir)
    dump = TopicDump(spark, inputs.output)
    dump.run(inputs.stream("document_messages"), checkpoint=inputs.checkpoint)
    return dump.records.read().drop("arrived_at")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every partition of both topics for lost, redelivered and out-of-order records."""
    inputs = JobInputs(spark, data_dir)
    document_messages, query_messages = (
        with_columns(inputs.read(name), source_table=f"'{name}'")
        for name in ("document_messages", "query_messages")
    )
    return records.audit_offsets(
        document_messages.union(query_messages), "source_table"
    )


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid document messages, each with its text and content-based ID."""
    parsed = JobInputs(spark, data_dir).documents("doc_id", "arrived_at")
    return parsed.select("msg_id", "doc_id", "text", "arrived_at")


def stream_dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the document stream by payload, keeping the first arrival and a copy count."""
    inputs = JobInputs(spark, data_dir)
    counter = DuplicateCounter(spark, inputs.output)
    counter.run(inputs.stream("document_messages"), checkpoint=inputs.checkpoint)
    return counter.copies()


def analyze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document token, with its position and a stop word flag."""
    inputs = JobInputs(spark, data_dir)
    return documents.analyze(inputs.documents(), inputs.analyzer_stop_words)


def analyze_full_word_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``analyze_documents``, but use Unicode word-boundary rules and add token types."""
    return _tokenize_with_types(JobInputs(spark, data_dir), "document_messages")


def analyze_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``analyze_full_word_break``, but read the multilingual topic."""
    return _tokenize_with_types(JobInputs(spark, data_dir), "multilingual_messages")


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct token counts, for sizing the index."""
    return estimates.estimate_vocabulary_growth(
        JobInputs(spark, data_dir).documents("arrived_at")
    )


def _tokenize_with_types(inputs: JobInputs, topic: str) -> DataFrame:
    parsed = documents.parse_documents(inputs.read(topic))
    tokens = documents.analyze(
        parsed, inputs.analyzer_stop_words, word_break.break_words
    )
    return with_columns(tokens, token_type=word_break.token_type("token"))
