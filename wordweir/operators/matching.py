"""Term-based reverse search: all-terms, minimum-match, any-word and flat Boolean queries.

Every matcher takes tokenized documents and returns one row per match, with the document's
``key``, the document columns named in ``keep_columns``, and the query's own columns.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from wordweir.frames import (
    aggregate_by,
    filter_without_pushdown,
    with_columns,
    with_expensive_columns,
)
from wordweir.functions.sql import Sql, drop_first, let, short_fingerprint
from wordweir.functions.text import distinct_tokens, remove_words
from wordweir.operators.presearch import (
    generate_candidates,
    hits,
    join_on_tokens,
    match_and_join_owners,
    materialize_search_inputs,
    total_document_frequency,
    with_document_frequencies,
)
from wordweir.operators.queries import (
    terms_to_clauses,
    compile_forms,
    clauses_to_form,
    tokens_by_occur,
)
from wordweir.scaling.joins import lookup_join, measure
from wordweir.session import materialize

# True if the query was already registered when the document arrived.
IS_LIVE = "(registered_at <= arrived_at)"

_MAX_DIRECT_SCAN_CLAUSES = 8
_FORM_TOKENS = "concat(anchors, coalesce(guards, array()), flatten(other_clauses))"


def all_clauses_match(clauses: Sql) -> Sql:
    """Build a predicate that checks whether every clause of a form matches the document.

    For long clause lists, the document is first reduced to the tokens they reference, which avoids
    a full scan per clause.
    """
    direct_check = f"forall({clauses}, clause -> {hits('clause')})"
    prefiltered_check = let(
        direct_check, tokens=f"array_intersect(tokens, flatten({clauses}))"
    )
    return f"if(size({clauses}) <= {_MAX_DIRECT_SCAN_CLAUSES}, {direct_check}, {prefiltered_check})"


def meets_min_match(terms: Sql, min_match: Sql) -> Sql:
    """Build a predicate requiring ``min_match`` raw terms in the document, counting duplicate terms."""
    n_hits = f"size(filter({terms}, term -> array_contains(held, term)))"
    return f"{let(n_hits, held=f'array_intersect(tokens, {terms})')} >= greatest({min_match}, 1)"


class FormIndex:
    """Index of queries with a ``form``, where each distinct form is keyed by its rarest clause."""

    # Extra query columns that are included in the probe and therefore in the ``form_id`` fingerprint.
    _details: tuple[str, ...] = ()

    def __init__(self, queries: DataFrame, documents: DataFrame, key: str = "msg_id"):
        self._key = key
        self.documents, self._queries = materialize_search_inputs(
            documents,
            with_columns(queries, form_id=short_fingerprint("form", *self._details)),
        )
        self.probes = self._queries.derive(materialize(self._choose_anchors()))

    def matches(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return the query-document pairs in which every clause of the query's form matches."""
        owners = self._queries.derive(self._queries.rows.drop("form"))
        return match_and_join_owners(
            self.documents,
            self.probes,
            owners,
            self._confirm,
            self._key,
            keep_columns,
            _FORM_TOKENS,
        )

    def totals(self, **aggregates: Sql) -> DataFrame:
        """Return every query with ``aggregates`` over its matching documents; counts default to 0.

        Aggregates are computed once per form, so matches never fan out to the queries sharing it.
        ``all_clauses_seen`` is true if each of the query's clauses matches at least one document.
        """
        form_totals = self.probes.rows.selectExpr(
            "form_id", "true AS all_clauses_seen"
        ).join(
            aggregate_by(self._form_matches(), ["form_id"], **aggregates),
            "form_id",
            "left",
        )
        joined = lookup_join(
            self._queries.rows, self.probes.derive(form_totals), ["form_id"], "left"
        )
        filled = joined.fillna(0, list(aggregates)).fillna(False, ["all_clauses_seen"])
        return filled.drop("form_id", "form")

    def _form_matches(self) -> DataFrame:
        return self._confirm(
            generate_candidates(self.documents, self.probes, self._key, _FORM_TOKENS)
        )

    @staticmethod
    def _confirm(candidates: DataFrame) -> DataFrame:
        return filter_without_pushdown(candidates, all_clauses_match("other_clauses"))

    def _choose_anchors(self) -> DataFrame:
        forms = self._queries.derive(
            self._queries.rows.select("form_id", "form", *self._details)
        )
        with_frequencies = with_document_frequencies(
            forms, "form_id", "flatten(form)", self.documents
        )
        weighted_clauses = f"transform(form, tokens -> ({total_document_frequency('tokens')} AS weight, tokens))"
        return (
            with_expensive_columns(
                with_frequencies, by_weight=f"sort_array({weighted_clauses})"
            )
            .filter("by_weight[0].weight > 0")
            .selectExpr(
                "form_id",
                "by_weight[0].tokens AS anchors",
                "by_weight[0].weight AS _reach",
                "get(by_weight, 1).tokens AS guards",
                f"{drop_first('by_weight.tokens', 2)} AS other_clauses",
                *self._details,
            )
        )


class _HitIndex(FormIndex):
    """Index of queries that also list ``wanted`` tokens, a superset of the tokens in their form."""

    _details = ("wanted",)

    def positions(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per match and ``pos`` where the document's ``sequence`` has a wanted ``token``.

        Positions are extracted during match verification, which avoids fetching the sequence later.
        """

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            token_positions = self._confirm(candidates).selectExpr(
                "*", "inline(occurrences)"
            )
            return token_positions.filter("array_contains(wanted, token)")

        occurrences = (
            "transform(sequence, (token, pos) -> (pos AS pos, token AS token))"
        )
        documents = with_columns(self.documents, occurrences=occurrences)
        owners = self._queries.derive(self._queries.rows.drop("form", "wanted"))
        keep_columns = [*keep_columns, "pos", "token"]
        return match_and_join_owners(
            documents,
            self.probes,
            owners,
            verify_candidates,
            self._key,
            keep_columns,
            "wanted",
        )


def match_all_terms(
    documents: DataFrame,
    queries: DataFrame,
    stop_words: Collection[str],
    keep_columns: Sequence[str] = (),
    key: str = "msg_id",
) -> DataFrame:
    """Match queries whose analyzed ``terms`` must all occur, ignoring stop words."""
    return FormIndex(compile_forms(queries, stop_words), documents, key).matches(
        keep_columns
    )


def match_min_terms(
    documents: DataFrame,
    queries: DataFrame,
    keep_columns: Sequence[str] = (),
    key: str = "msg_id",
) -> DataFrame:
    """Match queries with at least ``min_match`` raw ``terms`` in the document, adding ``n_hits``.

    A match missing at most k terms must contain one of any k + 1, so the rarest k + 1 are the
    anchors. Terms absent from every document count as missing up front, and duplicate terms are
    counted separately.
    """
    normalized = with_columns(
        queries, terms="sort_array(terms)", needed="greatest(min_match, 1)"
    )
    fingerprinted = with_columns(
        normalized, form_id=short_fingerprint("terms", "needed")
    )
    documents, materialized_queries = materialize_search_inputs(
        documents, fingerprinted.drop("min_match")
    )
    forms = materialized_queries.derive(
        materialized_queries.rows.select("form_id", "terms", "needed")
    )
    rarest_first = """sort_array(filter(
        transform(terms, term -> (frequency[term] AS n, term)), entry -> entry.n > 0)).term"""
    probes = (
        with_expensive_columns(
            with_document_frequencies(forms, "form_id", "terms", documents),
            seen=rarest_first,
        )
        .filter("size(seen) >= needed")
        .selectExpr(
            "form_id",
            "seen",
            "needed",
            "filter(seen, (term, no) -> term <=> get(seen, no - 1)) AS repeats",
            "array_distinct(slice(seen, 1, size(seen) - needed + 1)) AS anchors",
            f"{total_document_frequency('anchors')} AS _reach",
            "if(needed > 1, slice(seen, 2, size(seen) - needed + 1), NULL) AS guards",
        )
    )
    n_hits = """size(array_intersect(tokens, seen))
                + size(filter(repeats, term -> array_contains(tokens, term)))"""

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return with_expensive_columns(candidates, n_hits=n_hits).filter(
            "n_hits >= needed"
        )

    materialized_probes = materialized_queries.derive(materialize(probes))
    owners = materialized_queries.derive(
        materialized_queries.rows.drop("terms", "needed")
    )
    return match_and_join_owners(
        documents,
        materialized_probes,
        owners,
        verify_candidates,
        key,
        [*keep_columns, "n_hits"],
        "seen",
    )


def match_any_word(
    documents: DataFrame, phrases: DataFrame, key: str = "msg_id"
) -> DataFrame:
    """Match each ``phrase_no`` whose ``phrase`` shares a token with a document, adding ``n_shared``."""
    shared_tokens = join_on_tokens(
        documents, measure(_explode_phrase_tokens(phrases)), key
    )
    return aggregate_by(shared_tokens, ["phrase_no", key], n_shared="int(count(*))")


def match_first_phrase(
    documents: DataFrame, phrases: DataFrame, key: str = "msg_id"
) -> DataFrame:
    """Return the lowest ``phrase_no`` and its text for each document ``match_any_word`` matches.

    Only the lowest ``phrase_no`` per token can be selected, so each posting joins at most one row.
    """
    phrase_lookup = measure(phrases)
    first_per_token = aggregate_by(
        _explode_phrase_tokens(phrase_lookup.rows),
        ["token"],
        phrase_no="min(phrase_no)",
    )
    token_matches = join_on_tokens(
        documents, phrase_lookup.derive(first_per_token), key
    )
    first_per_document = aggregate_by(token_matches, [key], phrase_no="min(phrase_no)")
    return lookup_join(first_per_document, phrase_lookup, ["phrase_no"], costly=True)


def match_boolean(
    documents: DataFrame,
    queries: DataFrame,
    stop_words: Collection[str],
    key: str = "msg_id",
) -> DataFrame:
    """Match structured queries that contain only ``term`` clauses, adding ``n_should_hits``.

    ``should`` and ``must_not`` terms are checked only in documents that have the required terms.
    """
    term_queries = queries.filter("forall(clauses, clause -> clause.kind <=> 'term')")
    analyzed_clauses = f"""filter(
        transform(clauses, clause -> named_struct(
            'occur', clause.occur, 'tokens', {remove_words(distinct_tokens("clause.operand"), stop_words)})),
        clause -> size(clause.tokens) > 0)"""
    compiled = with_columns(term_queries, clauses=analyzed_clauses).selectExpr(
        "query_no",
        f"{clauses_to_form('clauses')} AS form",
        f"{tokens_by_occur('clauses', 'should')} AS optional",
        f"flatten({tokens_by_occur('clauses', 'must_not')}) AS forbidden",
    )
    n_should_hits = f"size(filter(optional, clause -> {hits('clause')}))"
    return (
        FormIndex(compiled, documents, key)
        .matches(["tokens"])
        .filter("NOT arrays_overlap(tokens, forbidden)")
        .selectExpr("query_no", key, f"{n_should_hits} AS n_should_hits")
    )


def find_live_hit_positions(
    documents: DataFrame, queries: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return the token positions matched by any query clause, for each live all-terms match."""
    compiled = with_columns(
        queries, clauses=terms_to_clauses("terms", stop_words)
    ).selectExpr(
        "query_id",
        "registered_at",
        f"{clauses_to_form('clauses')} AS form",
        "flatten(clauses.tokens) AS wanted",
        f"flatten({tokens_by_occur('clauses', 'must')}) AS required",
    )
    return (
        _HitIndex(compiled, documents)
        .positions(["arrived_at"])
        .filter(IS_LIVE)
        .selectExpr(
            "query_id",
            "msg_id",
            "pos",
            "token",
            "array_contains(required, token) AS is_required",
        )
    )


def _explode_phrase_tokens(phrases: DataFrame) -> DataFrame:
    return phrases.selectExpr(
        "phrase_no", f"explode({distinct_tokens('phrase')}) AS token"
    )
