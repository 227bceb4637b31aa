"""Running counts over the streams, with late rows attributed to their event time."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.clock import HOUR, time_bucket_index, slot_start
from wordweir.operators import mining, ranking
from wordweir.operators.documents import filter_with_text, read_documents
from wordweir.scaling.joins import measure, narrowed, semi_join
from wordweir.session import materialize
from wordweir.sources.event_log import EventLog, hour_of
from wordweir.sources.stored import PartitionedTable
from wordweir.streaming.archive import DocumentArchive
from wordweir.streaming.search import AllTermsSearch
from wordweir.streaming.service import RunningTotals, Service

_HOUR_START = slot_start("arrived_at", HOUR)


class DuplicateCounter(RunningTotals):
    """Detects duplicate documents in the document topic by ``doc_id``."""

    keys = "doc_id string"
    totals = "first struct<at timestamp, msg_id bigint>, last_seen_at timestamp, n_copies bigint"

    def aggregate(self, records: DataFrame) -> DataFrame:
        occurrences = filter_with_text(read_documents(records)).select(
            "msg_id", "doc_id", "arrived_at"
        )
        return aggregate_by(
            occurrences.dropDuplicates(["msg_id"]),
            ["doc_id"],
            first="min((arrived_at AS at, msg_id))",
            last_seen_at="max(arrived_at)",
            n_copies="count(*)",
        )

    def copies(self) -> DataFrame:
        """Return the first arrival, last arrival and copy count of each distinct document."""
        first_seen_exprs = "first.msg_id AS first_msg_id", "first.at AS first_seen_at"
        return self.read().selectExpr(
            "doc_id", *first_seen_exprs, "last_seen_at", "n_copies"
        )


class HourlyMatchCounter(Service):
    """Counts each query's matches per UTC hour. Consumes the query and document topics."""

    def __init__(self, spark: SparkSession, output: str, stop_words: Collection[str]):
        super().__init__(spark, output)
        self.search = AllTermsSearch(spark, f"{output}/search", stop_words)
        self.companion = self.search.registrar
        self.counts = PartitionedTable(
            spark,
            f"{output}/counts",
            "query_id string, hour_start timestamp, n_matches bigint, n_distinct bigint",
            {"hour bigint": hour_of("hour_start")},
        )

    def process(self, batch_id: int, queries: DataFrame, documents: DataFrame) -> None:
        """Count new matches. ``n_distinct`` counts each ``doc_id`` once per query and hour."""
        join_keys = ["query_id", "hour_start", "doc_id"]
        match_log = self.search.matches
        key_exprs = ["channel AS query_id", f"{_HOUR_START} AS hour_start", "doc_id"]
        matches = self.search.process(batch_id, queries, documents)
        new_counts = aggregate_by(matches, key_exprs, n_matches="count(*)")
        previous_matches = match_log.read(
            match_log.written_by(batch_id), before=batch_id
        )
        flagged = _flag_already_counted(
            new_counts, previous_matches.selectExpr(*key_exprs), join_keys
        )

        def sum_counts(df: DataFrame) -> DataFrame:
            aggregations = {
                column: f"sum({column})" for column in ("n_matches", "n_distinct")
            }
            return aggregate_by(df, ["query_id", "hour_start"], **aggregations)

        changes = with_columns(flagged, n_distinct="if(is_counted, 0, 1)")
        self.counts.merge(changes, batch_id, sum_counts)

    def report(self) -> DataFrame:
        """Return the counts with ``n_change``, the difference from the previous clock hour."""
        previous_hour_count = f"""sum(n_matches) OVER (
            PARTITION BY query_id ORDER BY {time_bucket_index("hour_start", HOUR)}
            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
        return with_columns(
            self.counts.read(),
            n_change=f"n_matches - coalesce({previous_hour_count}, 0)",
        )


class HourlyPairCounter(Service):
    """Counts bigrams per UTC hour in the document topic, for query suggestions.

    An hour has too many bigrams to rewrite in every batch, so each batch appends partial sums.
    """

    def __init__(self, spark: SparkSession, output: str, stop_words: Collection[str]):
        super().__init__(spark, output)
        self._archive = DocumentArchive(spark, f"{output}/documents")
        schema = "hour_start timestamp, w1 string, w2 string, n bigint"
        self._sums = EventLog(spark, f"{output}/sums", schema, "hour_start")
        self._stop_words = stop_words

    def process(self, batch_id: int, documents: DataFrame) -> None:
        new_documents = self._archive.admit(documents, batch_id).rows
        corpus = mining.tokenize_corpus(new_documents, self._stop_words)
        bigrams = mining.explode_bigrams(
            corpus, f"{_HOUR_START} AS hour_start", "1 AS n"
        )
        self._sums.append(self._sums.gathered(_sum_pair_counts(bigrams)), batch_id)

    def report(self, k: int) -> DataFrame:
        """Return the top ``k`` frequent bigrams for each hour."""
        counts = _sum_pair_counts(self._sums.read())
        return mining.top_bigrams(mining.filter_frequent(counts), k, per="hour_start")


class TermStatistics(RunningTotals):
    """Maintains the term statistics used for ranking as lines are appended to the corpus."""

    keys = "token string"
    totals = "df bigint, total_tf bigint"

    def aggregate(self, lines: DataFrame) -> DataFrame:
        return ranking.compute_term_counts(lines.selectExpr("line_text AS text"))

    def n_lines(self) -> int:
        """Return the running document count."""
        return _count_lines(self.read())

    def report(self) -> DataFrame:
        """Return the counts with each token's ``idf`` at the current corpus size."""
        counts = materialize(self.read())
        return with_columns(
            counts.filter("token <> ''"), idf=ranking.idf(_count_lines(counts), "df")
        )


def _flag_already_counted(
    new_df: DataFrame, previous_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Flag ``new_df`` rows whose key is in ``previous_df``, shuffling them only if many match."""
    if previous_df.isEmpty():
        return with_columns(new_df, is_counted="false")
    measured = measure(new_df)
    candidates = (semi_join if measured.is_small else narrowed)(
        previous_df, measured, join_keys
    )
    counted = measured.reduced(with_columns(candidates.distinct(), is_counted="true"))
    return measured.rows.join(counted.join_side(), join_keys, "left")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return aggregate_by(pairs, ["hour_start", "w1", "w2"], n="sum(n)")


def _count_lines(counts: DataFrame) -> int:
    return sum(row.df for row in counts.filter("token = ''").collect())
