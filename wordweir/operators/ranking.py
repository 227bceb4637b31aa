"""Full-text search over stored lines: the positional index, term statistics and ranked hits.

Lines have ``line_id`` and ``text``. Stop words are not removed here.
"""

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns, with_expensive_columns
from wordweir.functions.sql import Sql, drop_first, fingerprint, let
from wordweir.functions.text import token_positions, tokenize
from wordweir.operators.documents import build_postings
from wordweir.operators.presearch import generate_candidates, with_document_frequencies
from wordweir.scaling.joins import Measured, filter_by_keys, lookup_join, measure
from wordweir.scaling.ordering import top_k_per_group
from wordweir.session import run_concurrently, materialize, run_with_metrics

DEFAULT_TOP_K = 10

# Subqueries take space quadratic in a search's length, so longer searches are not split.
_MAX_SPLIT_TOKENS = 16

_RANK_ORDER = ["round(score, 6) DESC", "line_id"]
_ACCUMULATE_TERM_SCORE = let(
    """if(tf IS NULL, tally,
          (tally.held + term.times AS held, tally.total + term.weight * sqrt(tf) AS total))""",
    tf="get(counts, int(array_position(tokens, term.token)) - 1)",
)
_SCORE = f"""aggregate(terms, (0 AS held, 0D AS total), (tally, term) -> {_ACCUMULATE_TERM_SCORE},
                       tally -> tally.held / n_asked * tally.total / sqrt(n_tokens))"""


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Build ``token, line_id, tf, positions, line_length`` rows per line, without a shuffle."""
    entries = with_expensive_columns(lines, sequence=tokenize("text")).selectExpr(
        "line_id",
        "size(sequence) AS line_length",
        f"{token_positions('sequence')} AS entries",
    )
    return (
        with_expensive_columns(entries, entries="entries")
        .selectExpr("line_id", "line_length", "inline(entries)")
        .selectExpr(
            "token", "line_id", "size(positions) AS tf", "positions", "line_length"
        )
    )


def compute_term_counts(lines: DataFrame) -> DataFrame:
    """Compute each token's document frequency ``df`` and total occurrence count ``total_tf``.

    An empty token is appended to every line, so its row gives the total line count.
    """
    tokens = f"array_append(coalesce({tokenize('text')}, array()), '')"
    with_sorted_tokens = with_expensive_columns(lines, tokens=f"sort_array({tokens})")
    return aggregate_by(
        with_sorted_tokens.selectExpr("tokens", "posexplode(tokens) AS (pos, token)"),
        ["token"],
        df="count_if(NOT get(tokens, pos - 1) <=> token)",
        total_tf="count(*)",
    )


def idf(n_lines: int, doc_freq: Sql) -> Sql:
    """Return the inverse document frequency of a token found in ``doc_freq`` of ``n_lines`` lines."""
    return f"(1 + ln({n_lines} / ({doc_freq} + 1)))"


def search(lines: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` lines per request by classic TF-IDF: ``request_id, rank_no, line_id, score``.

    A line containing m of the q search tokens scores m / q times the sum, over those tokens, of
    sqrt(tf / line length) * idf^2. Lines rank by score rounded to six decimals, then by ``line_id``.
    """
    (corpus, metrics), searches = run_concurrently(
        lines.sparkSession,
        lambda: run_with_metrics(
            materialize, _to_bag_of_words(lines, "line_id", "text"), n_lines="count(*)"
        ),
        lambda: measure(_to_bag_of_words(requests, "request_id", "search_text")),
    )
    return _rank_top_k(corpus, metrics["n_lines"], searches, k)


def search_index(
    index: DataFrame, n_lines: int, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run ``search`` on an inverted index of ``n_lines`` lines, using only the requested tokens."""
    searches = measure(_to_bag_of_words(requests, "request_id", "search_text"))
    search_tokens = searches.derive(build_postings(searches.rows).distinct())
    entries = filter_by_keys(index, search_tokens, "token")
    per_line = aggregate_by(
        entries, ["line_id", "line_length"], held="collect_list((token, tf))"
    )
    corpus = per_line.selectExpr(
        "line_id",
        "held.token AS tokens",
        "held.tf AS counts",
        "line_length AS n_tokens",
    )
    return _rank_top_k(materialize(corpus), n_lines, searches, k)


def _rank_top_k(
    corpus: DataFrame, n_lines: int, searches: Measured, k: int
) -> DataFrame:
    """Return the exact top ``k`` corpus lines for each search. Both inputs are bags of words.

    Scoring every hit of every request would repeat the work for a common token in each request
    that contains it. Instead, a search is split into *subqueries*: each token alone, and each token
    with all more frequent ones, where a line must contain the first and at least one other. A line
    gets its full score in the subquery of its rarest token and never a higher one elsewhere, so the
    union of each subquery's top ``k`` contains the exact result. Identical subqueries are
    deduplicated across requests and ranked once.
    """
    subqueries = measure(_split_into_subqueries(searches, corpus, n_lines))
    n_anchors = f"if(size(terms) > {_MAX_SPLIT_TOKENS}, size(terms), 1)"
    probes = with_columns(
        subqueries.rows.drop("request_id").distinct(),
        anchors=f"slice(terms.token, 1, {n_anchors})",
        guards=drop_first("terms.token", n_anchors),
        _reach=f"aggregate(slice(terms.df, 1, {n_anchors}), 0L, (total, df) -> total + df)",
    )
    pairs = generate_candidates(corpus, subqueries.derive(probes), "line_id")
    scored = pairs.selectExpr("form_id", "line_id", f"{_SCORE} AS score")
    top_per_subquery = top_k_per_group(scored, ["form_id"], _RANK_ORDER, k)
    subquery_requests = subqueries.derive(
        subqueries.rows.select("form_id", "request_id")
    )
    hits = aggregate_by(
        lookup_join(top_per_subquery, subquery_requests, ["form_id"], costly=True),
        ["request_id", "line_id"],
        score="max(score)",
    )
    top_per_request = top_k_per_group(hits, ["request_id"], _RANK_ORDER, k)
    return top_per_request.select("request_id", "rank_no", "line_id", "score")


def _to_bag_of_words(df: DataFrame, key: str, text_column: str) -> DataFrame:
    """Convert each text to its distinct ``tokens``, their ``counts`` and the total ``n_tokens``."""
    return df.selectExpr(
        key, f"{token_positions(tokenize(text_column))} AS entries"
    ).selectExpr(
        key,
        "entries.token AS tokens",
        "transform(entries, entry -> size(entry.positions)) AS counts",
        "size(flatten(entries.positions)) AS n_tokens",
    )


def _split_into_subqueries(
    searches: Measured, corpus: DataFrame, n_lines: int
) -> DataFrame:
    """Return ``request_id, n_asked, terms, form_id`` per subquery, with terms sorted rarest first."""
    rarest_first = f"""sort_array(filter(
        zip_with(tokens, counts, (token, times) -> struct(
            frequency[token] AS df, token, times,
            times * pow({idf(n_lines, "frequency[token]")}, 2) AS weight)),
        term -> term.df > 0))"""
    singletons_and_suffixes = f"""array_distinct(flatten(transform(
        known, (term, no) -> array(array(term), {drop_first("known", "no")}))))"""
    subquery_terms = f"if(size(known) > {_MAX_SPLIT_TOKENS}, array(known), {singletons_and_suffixes})"
    with_frequencies = with_document_frequencies(
        searches, "request_id", "tokens", corpus
    )
    subqueries = with_expensive_columns(
        with_frequencies, known=rarest_first
    ).selectExpr(
        "request_id", "n_tokens AS n_asked", f"explode({subquery_terms}) AS terms"
    )
    return with_columns(subqueries, form_id=fingerprint("n_asked", "terms"))
