"""Document quality filtering using two fixed rules and an isolation forest over text statistics."""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordweir.frames import aggregate_by
from wordweir.llm.arrays import offsets_to_row_indices, row_sums
from wordweir.llm.blocks import (
    Batches,
    select_id_and_text,
    map_batches,
    unique_column_name,
    with_batch_columns,
)
from wordweir.llm.isolation_forest import IsolationForest
from wordweir.llm.sampling import bounded_sample
from wordweir.llm.words import (
    WHITE_SPACE,
    WordBatch,
    window_coverage_mask,
    byte_membership_mask,
    split_words,
)
from wordweir.scaling.joins import measure
from wordweir.session import write_and_read

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_NGRAM_SIZE = 5
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Maps each statistic to the characters it counts.
_COUNTED_CHAR_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": punctuation,
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
}
_REPETITION_COLUMNS = ["n_dup_lines", "n_repeat_words", "n_doubled_words"]
_STATISTICS_SCHEMA = ", ".join(
    f"{name} long"
    for name in [
        "n_words",
        "word_chars",
        *_COUNTED_CHAR_CLASSES,
        "n_lines",
        *_REPETITION_COLUMNS,
    ]
)
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Keeps a document if it passes the fixed rules and scores below ``threshold``."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
    ) -> "QualityModel":
        """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

        The forest is fitted on at most ``sample_size`` good documents. The threshold minimises
        classification errors over all labelled documents that pass the fixed rules. Null labels are
        ignored, and conflicting labels resolve to good. Unless the training data has both good and
        bad documents, only the fixed rules apply.
        """
        doc_labels_df = aggregate_by(
            labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL"),
            ["doc_id"],
            is_good="max(quality) > 0",
        )
        labelled_df = select_id_and_text(docs).join(
            measure(doc_labels_df).join_side(), "doc_id"
        )
        stats_df = write_and_read(
            with_batch_columns(
                labelled_df,
                _compute_text_statistics,
                f"{_STATISTICS_SCHEMA}, base_failed boolean",
                "text",
            )
            .filter("NOT base_failed")
            .drop("text")
        )
        sample = bounded_sample(
            stats_df.filter("is_good"), "doc_id, word_chars", sample_size
        )
        forest = IsolationForest.fit(_build_features(sample))
        return cls(forest, _calibrate_threshold(forest, stats_df))

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add the text statistics, ``base_failed``, the forest's ``anomaly`` score, and ``kept``.

        Words are split on ASCII whitespace. Null or empty text has no words and fails the fixed
        rules; long text is not truncated. Each row's result depends only on its text, so ids may be
        null or duplicated. Other columns are preserved unless an output column has the same name.
        Empty input produces empty output.
        """
        schema = (
            f"{_STATISTICS_SCHEMA}, base_failed boolean, anomaly double, kept boolean"
        )
        return with_batch_columns(docs, self._assess, schema, "text")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``assess`` marks as ``kept``, preserving the input schema."""
        flag_col = unique_column_name(docs, "kept")

        def compute_keep_flag(texts: pa.Array) -> dict:
            return {flag_col: self._assess(texts)["kept"]}

        return (
            with_batch_columns(docs, compute_keep_flag, f"{flag_col} boolean", "text")
            .filter(col(flag_col))
            .drop(flag_col)
        )

    def _assess(self, texts: pa.Array) -> dict:
        stats = _compute_text_statistics(texts)
        anomaly_scores = self.forest.score(_build_features(stats))
        keep_mask = ~stats["base_failed"] & (anomaly_scores < self.threshold)
        return stats | {"anomaly": anomaly_scores, "kept": keep_mask}


def _calibrate_threshold(forest: IsolationForest, stats_df: DataFrame) -> float:
    """Return the median of the lowest-error thresholds, using a histogram of labelled scores."""

    def bin_scores(batches: Batches) -> Batches:
        for batch in batches:
            bins = (forest.score(_build_features(batch)) * _SCORE_BINS).astype(np.int32)
            yield pa.record_batch({"is_good": batch["is_good"], "step": bins})

    binned_df = map_batches(stats_df, bin_scores, "is_good boolean, step int")
    bad_counts, good_counts = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for is_good, bin_index, count in (
        binned_df.groupBy("is_good", "step").count().collect()
    ):
        (good_counts if is_good else bad_counts)[bin_index] = count
    if not (good_counts.any() and bad_counts.any()):
        return np.inf
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return (best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS


def _build_features(stats: dict | pa.Table | pa.RecordBatch) -> np.ndarray:
    """Build ratio features in [0, 1]. Smoothing the denominators reduces noise in short texts."""

    def smoothed_ratio(
        numerator_col: str, denominator_col: str, smoothing: int, scale: float = 1
    ) -> np.ndarray:
        return (
            np.asarray(stats[numerator_col])
            / (np.asarray(stats[denominator_col]) + smoothing)
            / scale
        )

    ratios = [
        smoothed_ratio("word_chars", "n_words", 1, scale=20),
        smoothed_ratio("n_symbols", "n_words", 10),
        smoothed_ratio("n_punctuation", "n_words", 10, scale=2),
        smoothed_ratio("n_capitals", "word_chars", 50),
        smoothed_ratio("n_digits", "word_chars", 200),
        smoothed_ratio("n_dup_lines", "n_lines", 10),
        smoothed_ratio("n_repeat_words", "n_words", 10),
        smoothed_ratio("n_doubled_words", "n_words", 10, scale=0.5),
    ]
    return np.minimum(np.stack(ratios, axis=1), 1)


def _compute_text_statistics(texts: pa.Array) -> dict:
    words = split_words(texts)
    raw_bytes = words.data.tobytes()

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return row_sums(byte_membership_mask(raw_bytes, byte_set), words.text_bounds)

    n_lines, n_distinct_lines = _count_lines(texts, words)
    bigram_starts, bigram_offsets = words.windows(2)
    n_words = words.counts
    n_repeat_words = _count_repeated_ngram_words(words)
    return {
        "n_words": n_words,
        "word_chars": np.diff(words.text_bounds)
        - count_bytes(WHITE_SPACE + _CONTINUATION_BYTES),
        **{
            name: count_bytes(characters.encode())
            for name, characters in _COUNTED_CHAR_CLASSES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
        "n_doubled_words": row_sums(
            words.codes[bigram_starts] == words.codes[bigram_starts + 1], bigram_offsets
        ),
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    }


def _count_lines(texts: pa.Array, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = split_words(texts, b"\n")
    word_start, word_end = (
        np.searchsorted(words.starts, offsets) for offsets in (lines.starts, lines.ends)
    )
    has_word = word_start < word_end
    distinct_keys = np.unique(
        (offsets_to_row_indices(lines.bounds) << 32 | lines.codes)[has_word]
    )
    return row_sums(has_word, lines.bounds), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_ngram_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_starts, offsets = words.windows(_REPEAT_NGRAM_SIZE)
    keys = words.window_hashes(
        ngram_starts, _REPEAT_NGRAM_SIZE
    ) + offsets_to_row_indices(offsets).view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    return row_sums(
        window_coverage_mask(
            ngram_starts[is_repeated], _REPEAT_NGRAM_SIZE, len(words.codes)
        ),
        words.bounds,
    )
