"""Message import and export: ingesting the post feed and dumping a topic."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import repartition_small_input, with_columns
from wordweir.operators.documents import filter_feed_by_language
from wordweir.operators.records import RECORD_TEXT, line_to_payload
from wordweir.session import materialize
from wordweir.sources.event_log import EventLog
from wordweir.sources.lines import add_line_numbers
from wordweir.sources.stored import BatchTable
from wordweir.sources.topics import Topic
from wordweir.streaming.service import Service


class FeedIngestor(Service):
    """Appends feed lines that have text in the given language to JSON Lines files or a topic."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        topic: Topic | None = None,
        language: str = "en",
    ):
        if not folder and not topic:
            raise ValueError(
                "the harvest needs a destination: a folder, a topic or both"
            )
        super().__init__(spark, folder)
        self.files = (
            BatchTable(spark, folder, "line_text string", "text") if folder else None
        )
        self.topic = topic
        self._language = language

    def process(self, batch_id: int, lines: DataFrame) -> None:
        filtered = filter_feed_by_language(
            repartition_small_input(add_line_numbers(lines)), self._language
        )
        if self.topic:
            filtered = materialize(filtered)
            # The stream ID is stable across restarts and unique among jobs writing to one topic.
            stream_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            messages = with_columns(filtered, payload=line_to_payload("line_text"))
            self.topic.publish(messages, f"{stream_id}/{batch_id}")
        if self.files:
            self.files.append(filtered, batch_id)


class TopicDump(Service):
    """Writes every record of a topic once to ``records``, with its readable ``record_text``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.records = EventLog(
            spark,
            output,
            "msg_id bigint, partition_no int, msg_offset bigint, record_text string, "
            "arrived_at timestamp",
        )

    def process(self, batch_id: int, records: DataFrame) -> None:
        new_records = self.records.unseen(records, "msg_id").rows
        self.records.append(
            with_columns(new_records, record_text=RECORD_TEXT), batch_id
        )
