"""Mine a corpus for bigrams and phrases that make realistic queries."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns, with_expensive_columns
from wordweir.functions.payloads import build_query_payload
from wordweir.functions.sql import Sql
from wordweir.functions.text import clean_for_mining, extract_mining_words
from wordweir.scaling.joins import lookup_join, measure
from wordweir.scaling.ordering import top_k_by_count, top_k_per_group
from wordweir.scaling.summaries import find_frequent_items
from wordweir.session import materialize, run_with_metrics

# Minimum number of occurrences for a bigram or phrase to be considered frequent.
MIN_COUNT = 5
MAX_PHRASE_WORDS = 6

_N_PAIRS = "greatest(size(words) - 1, 0)"
_PAIRS = f"""cast(arrays_zip(slice(words, 1, {_N_PAIRS}), slice(words, 2, {_N_PAIRS}))
                  AS array<struct<w1: string, w2: string>>)"""


def tokenize_corpus(texts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add ``cleaned`` and ``words`` to the rows that have a non-empty ``text``."""
    cleaned = with_columns(texts.filter("text <> ''"), cleaned=clean_for_mining("text"))
    return with_expensive_columns(
        cleaned, words=extract_mining_words("cleaned", stop_words)
    )


def explode_bigrams(corpus: DataFrame, *columns: Sql) -> DataFrame:
    """Return one row per bigram occurrence: ``columns``, ``w1`` and ``w2``."""
    return corpus.selectExpr(*columns, f"inline({_PAIRS})")


def count_bigrams(corpus: DataFrame) -> DataFrame:
    """Count the occurrences of each bigram, returning ``w1, w2, n``."""
    return aggregate_by(explode_bigrams(corpus), ["w1", "w2"], n="count(*)")


def compute_bigram_stats(corpus: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return the ``count_bigrams`` columns plus ``n_lines`` and ``is_frequent``.

    ``n_lines`` counts only a bigram's first occurrence within each line, avoiding a second shuffle.
    """
    sorted_bigrams = with_expensive_columns(corpus, pairs=f"sort_array({_PAIRS})")
    return aggregate_by(
        sorted_bigrams.selectExpr("pairs", "posexplode(pairs) AS (pos, pair)"),
        ["pair.w1", "pair.w2"],
        n="count(*)",
        n_lines="count_if(NOT get(pairs, pos - 1) <=> pair)",
        is_frequent=f"count(*) >= {min_count}",
    )


def filter_frequent(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return the rows where ``n`` is at least ``min_count``."""
    return counts.filter(f"n >= {min_count}")


def top_bigrams(counts: DataFrame, k: int, per: str | None = None) -> DataFrame:
    """Return the ``k`` most frequent bigrams, overall or ``per`` group, breaking ties by ``w1, w2``."""
    if per:
        return top_k_per_group(counts, [per], ["n DESC", "w1", "w2"], k)
    return top_k_by_count(counts, "n", ["w1", "w2"], k)


def mine_queries(corpus: DataFrame, k: int, min_count: int = MIN_COUNT) -> DataFrame:
    """Return the top frequent bigrams as two-term queries: ``rank_no, w1, w2, n, terms, payload``."""
    top_k = top_bigrams(filter_frequent(count_bigrams(corpus), min_count), k)
    queries = top_k.selectExpr("rank_no", "w1", "w2", "n", "array(w1, w2) AS terms")
    return with_columns(queries, payload=build_query_payload("terms"))


def score_collocations(corpus: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return frequent bigrams with their unigram counts, relative frequency, PMI and t-score."""
    materialized_corpus, metrics = run_with_metrics(
        materialize, corpus.select("words"), total="sum(size(words))"
    )
    total_words = f"double({metrics['total'] or 0})"
    word_counts = aggregate_by(
        materialized_corpus.selectExpr("explode(words) AS word"), ["word"], n="count(*)"
    )
    frequent_words = measure(filter_frequent(word_counts, min_count))
    bigrams = filter_frequent(count_bigrams(materialized_corpus), min_count)
    for word_col, count_col in (("w1", "n1"), ("w2", "n2")):
        count_lookup = frequent_words.derive(
            frequent_words.rows.toDF(word_col, count_col)
        )
        bigrams = lookup_join(bigrams, count_lookup, [word_col], costly=True)
    expected_count = f"(double(n1) * n2 / {total_words})"
    return with_columns(
        bigrams.select("w1", "w2", "n", "n1", "n2"),
        raw_freq=f"n / {total_words}",
        pmi=f"log2(n / {expected_count})",
        t_score=f"(n - {expected_count}) / sqrt(n)",
    )


def find_frequent_phrases(
    corpus: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_PHRASE_WORDS
) -> DataFrame:
    """Return frequent n-grams of two to ``max_words`` words, flagging maximal ones with ``is_maximal``.

    A phrase is maximal if no longer frequent phrase contains it. Each phrase also emits its prefix
    and suffix (n-1)-grams, which the final aggregation marks as non-maximal.
    """
    ngrams = (
        corpus.selectExpr("words", "posexplode(words) AS (start, word)")
        .selectExpr("words", "start", f"explode(sequence(2, {max_words})) AS n_words")
        .filter("start + n_words <= size(words)")
        .selectExpr(
            "array_join(slice(words, start + 1, n_words), ' ') AS phrase", "n_words"
        )
    )
    counts = filter_frequent(
        aggregate_by(ngrams, ngrams.columns, n="count(*)"), min_count
    )
    with_subphrases = counts.selectExpr("""stack(3, phrase, n_words, n,
                    substring_index(phrase, ' ', n_words - 1), n_words - 1, NULL,
                    substr(phrase, instr(phrase, ' ') + 1), n_words - 1, NULL
           ) AS (phrase, n_words, n)""")
    return aggregate_by(
        with_subphrases.filter("n_words >= 2"),
        ngrams.columns,
        n="max(n)",
        is_maximal="count(*) = 1",
    )


def approx_top_bigrams(corpus: DataFrame, k: int, relative_error: float) -> DataFrame:
    """Estimate the top ``k`` bigrams, with count error within ``relative_error`` of all occurrences.

    Each partition emits a fixed-size summary instead of its bigrams, and the summaries are merged.
    """
    bigrams = explode_bigrams(corpus).selectExpr("w1 || ' ' || w2 AS item")
    summaries = find_frequent_items(bigrams, max(k, math.ceil(1 / relative_error)))
    word_exprs = ["split(item, ' ')[0] AS w1", "split(item, ' ')[1] AS w2"]
    top_k = top_bigrams(aggregate_by(summaries, word_exprs, n="sum(n)"), k)
    return top_k.selectExpr("w1", "w2", "rank_no", "n AS n_estimate")
