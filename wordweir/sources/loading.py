"""Incrementally load files into a topic without dropping or duplicating lines."""

import logging
import uuid

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns
from wordweir.operators.records import line_to_payload
from wordweir.scaling.joins import lookup_join, measure
from wordweir.sources.stored import BatchTable, PartitionedTable
from wordweir.sources.topics import Topic

_FILE_KEY_SCHEMA = "load_no int, file_name string"
_PROGRESS_SCHEMA = "progress struct<call_no bigint, last_line_no bigint, digest bigint>"

_log = logging.getLogger(__name__)


class FileLoader:
    """Publishes file lines to a topic, tracking progress per load and file in ``state_dir``.

    A load is one pass over the files and may span many calls as they grow. Files are identified by
    name and content hash: only new lines are sent for an appended file, while a rewritten file is
    resent in full. Duplicates occur only if a call is interrupted while writing to Kafka.
    """

    def __init__(self, topic: Topic, state_dir: str):
        self._topic = topic
        counts_schema = "skipped_through bigint, n_skipped bigint, n_published bigint"
        self._plans = BatchTable(
            topic.spark,
            f"{state_dir}/plans",
            f"{_FILE_KEY_SCHEMA}, {_PROGRESS_SCHEMA}, {counts_schema}",
        )
        self._sent = PartitionedTable(
            topic.spark,
            f"{state_dir}/sent",
            f"{_FILE_KEY_SCHEMA}, {_PROGRESS_SCHEMA}",
            {"load_no int": "load_no"},
        )

    def latest_load(self) -> int:
        """Return the highest load number, or 0 if there are no loads."""
        self._settle()
        return self._sent.read().selectExpr("coalesce(max(load_no), 0)").first()[0]

    def publish(
        self, lines: DataFrame, load_no: int | None = None, new_load: bool = False
    ) -> DataFrame:
        """Publish a load's unsent lines and return ``n_published`` and ``n_skipped`` per file.

        Resumes the latest load by default. ``new_load`` starts a new one, which republishes known
        files as new messages. A call with an explicit ``load_no`` is idempotent.
        """
        self._settle()
        load_no = load_no or max(self.latest_load() + new_load, 1)
        call_no = self._plans.next_batch_id()
        load_id = uuid.uuid4().hex
        plan_batch = self._plans.append(
            self._plan(lines, load_no, call_no), call_no, load_id
        )
        plan = measure(
            self._plans.read_batches([plan_batch]),
            published="count_if(n_published > 0)",
            skipped="count_if(n_published = 0)",
        )
        if plan.facts["published"]:
            lines_with_plan = lookup_join(lines, plan, ["file_name"])
            unsent_lines = lines_with_plan.filter(
                "(line_no <= skipped_through) IS NOT TRUE"
            )
            self._topic.publish(
                with_columns(unsent_lines, payload=line_to_payload("line_text")),
                load_id,
            )
        self._sent.merge(plan.rows, call_no, _get_latest_progress)
        _log.info(
            "published lines of %(published)d files and skipped %(skipped)d", plan.facts
        )
        return plan.rows.select("load_no", "file_name", "n_published", "n_skipped")

    def _settle(self) -> None:
        """Recover an interrupted call, recording progress only if its lines reached the topic."""
        for batch in self._plans.latest():
            if not self._sent.finish(batch.batch_id):
                plan = self._plans.read_batches(
                    [batch] if self._topic.has_load(batch.label) else []
                )
                self._sent.merge(plan, batch.batch_id, _get_latest_progress)

    def _plan(self, lines: DataFrame, load_no: int, call_no: int) -> DataFrame:
        progress_df = self._sent.read([self._sent.folder_of(load_no)])
        prior_progress = measure(
            progress_df.selectExpr("file_name", "progress AS known")
        )
        line_hashes = lines.selectExpr(
            "file_name", "line_no", "xxhash64(line_no, line_text) AS hash"
        )
        was_sent = "line_no <= known.last_line_no"
        is_unchanged = f"bit_xor(if({was_sent}, hash, 0)) = known.digest"
        file_stats = aggregate_by(
            lookup_join(line_hashes, prior_progress, ["file_name"], "left"),
            ["file_name", "known"],
            last_line_no="max(line_no)",
            digest="bit_xor(hash)",
            n_lines="count(*)",
            n_skipped=f"if({is_unchanged}, count_if({was_sent}), 0)",
        )
        return with_columns(
            file_stats,
            load_no=str(load_no),
            progress=f"({call_no}L AS call_no, last_line_no, digest)",
            skipped_through="if(n_skipped > 0, known.last_line_no, NULL)",
            n_published="n_lines - n_skipped",
        )


def _get_latest_progress(entries: DataFrame) -> DataFrame:
    return aggregate_by(entries, ["load_no", "file_name"], progress="max(progress)")
