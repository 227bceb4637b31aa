"""Per-query reports: match counts, pre-search cost, and reasons for missing matches."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, filter_without_pushdown, with_columns
from wordweir.functions.clock import (
    MILLISECOND,
    elapsed_units,
    add_interval,
    time_bucket_index,
)
from wordweir.functions.sql import Sql, fingerprint, let
from wordweir.operators.matching import IS_LIVE, FormIndex, all_clauses_match
from wordweir.operators.presearch import generate_candidates, with_anchor_clauses
from wordweir.operators.queries import compile_forms, clauses_to_form
from wordweir.operators.records import RETENTION
from wordweir.scaling.joins import lookup_join, measure
from wordweir.session import materialize


def aggregate_per_query(
    queries: DataFrame, matches: DataFrame, key: str = "query_id", /, **counts: Sql
) -> DataFrame:
    """Add the named aggregates over each query's matches, defaulting to 0 if it has none."""
    totals = aggregate_by(matches, [key], **counts)
    return queries.join(totals, key, "left").fillna(0, list(counts))


def count_hits(
    documents: DataFrame,
    queries: DataFrame,
    stop_words: Collection[str],
    key: str = "msg_id",
) -> DataFrame:
    """Replace each query's ``terms`` with ``n_documents``, its all-terms match count."""
    index = FormIndex(compile_forms(queries, stop_words), documents, key)
    return index.totals(n_documents="count(*)").drop("all_clauses_seen")


def compute_presearch_precision(
    documents: DataFrame, queries: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Compute the candidate count, match count and hit rate for each query that has clauses.

    Each query yields two probes, with and without its non-anchor clauses. Probes are deduplicated,
    so the candidates of a common anchor aren't regenerated for every query that shares it.
    """
    documents = materialize(documents)
    anchored = with_columns(
        with_anchor_clauses(documents, queries, stop_words),
        anchors="sort_array(array_distinct(flatten(anchor_clauses.tokens)))",
        _reach="aggregate(anchor_clauses.weight, 0L, (total, weight) -> total + weight)",
    )
    other_clauses = f"array_remove({clauses_to_form('clauses')}, anchors)"
    query_probes = anchored.selectExpr(
        "query_id",
        "anchors",
        "_reach",
        f"posexplode(array(array(), {other_clauses})) AS (is_whole, others)",
    )
    measured_probes = measure(
        with_columns(query_probes, form_id=fingerprint("anchors", "others"))
    )
    distinct_probes = aggregate_by(
        measured_probes.rows, ["form_id", "anchors", "others"], _reach="min(_reach)"
    )
    probes = materialize(with_columns(distinct_probes, guards="get(others, 0)"))
    pairs = generate_candidates(documents, measured_probes.derive(probes), "msg_id")
    counts = aggregate_by(
        filter_without_pushdown(pairs, all_clauses_match("others")),
        ["form_id"],
        n="count(*)",
    )
    report = aggregate_by(
        lookup_join(
            measured_probes.rows, measured_probes.reduced(counts), ["form_id"], "left"
        ).fillna(0),
        ["query_id"],
        n_candidates="sum(n * (1 - is_whole))",
        n_matches="sum(n * is_whole)",
    )
    return with_columns(report, hit_rate="try_divide(n_matches, n_candidates)")


def compare_rules(
    queries: DataFrame,
    all_terms_matches: DataFrame,
    min_terms_matches: DataFrame,
    key: str = "query_id",
) -> DataFrame:
    """Count, per query, the documents matched by both rules and by only one of them.

    Matches reference their query by ``key``. It is shuffled with every match, so prefer a short one.
    """
    pair_keys = [key, "msg_id"]
    tagged_matches = all_terms_matches.selectExpr(*pair_keys, "1 AS vote").union(
        min_terms_matches.selectExpr(*pair_keys, "-1")
    )
    report = aggregate_per_query(
        queries,
        aggregate_by(tagged_matches, pair_keys, balance="sum(vote)"),
        key,
        n_both="count_if(balance = 0)",
        n_only_all_terms="count_if(balance > 0)",
        n_only_min_terms="count_if(balance < 0)",
    ).select("query_id", "n_both", "n_only_all_terms", "n_only_min_terms")
    return with_columns(report, agrees="n_only_all_terms + n_only_min_terms = 0")


def find_silent_queries(
    documents: DataFrame, queries: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return the queries that have no live match, with ``n_earlier_matches`` and a ``reason``."""
    forms = with_columns(
        compile_forms(queries, stop_words), has_clauses="size(form) > 0"
    )
    match_stats = FormIndex(forms, documents).totals(
        n_earlier_matches="count(*)", arrived_at="max(arrived_at)"
    )
    return match_stats.filter(f"{IS_LIVE} IS NOT TRUE").selectExpr(
        "query_id",
        """CASE WHEN NOT has_clauses THEN 'no_clauses'
                WHEN n_earlier_matches > 0 THEN 'registered_too_late'
                WHEN NOT all_clauses_seen THEN 'unseen_word'
                ELSE 'never_together' END AS reason""",
        "n_earlier_matches",
    )


def find_backfill_matches(
    documents: DataFrame, forms: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Return matches whose document predates the query but was still retained, with ``age_ms``.

    Time is bucketed by the retention period, and the bucket is appended to every token. A query is
    indexed under its own bucket and the previous one, so it is never joined to older documents.
    """

    def append_bucket(tokens: Sql, bucket: Sql) -> Sql:
        return let(
            f"transform({tokens}, token -> token || suffix)", suffix=f"' ' || {bucket}"
        )

    query_bucket = time_bucket_index("registered_at", retention)
    bucketed_forms = with_columns(
        forms, slot=f"explode(array({query_bucket} - 1, {query_bucket}))"
    )
    index = FormIndex(
        with_columns(
            bucketed_forms,
            form=f"transform(form, clause -> {append_bucket('clause', 'slot')})",
        ),
        with_columns(
            documents,
            tokens=append_bucket("tokens", time_bucket_index("arrived_at", retention)),
        ),
    )
    is_retained = f"{add_interval('arrived_at', retention)} > registered_at"
    backfill_matches = (
        index.matches(["arrived_at"])
        .filter(f"NOT {IS_LIVE} AND {is_retained}")
        .drop("slot")
    )
    return with_columns(
        backfill_matches,
        age_ms=elapsed_units("arrived_at", "registered_at", MILLISECOND),
    )
