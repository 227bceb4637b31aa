"""Term queries: validation, the registry, and compilation into clauses and forms.

A *clause* is a set of alternative tokens and matches a document that contains any of them. A
query's *form* is its conjunctive normal form without the optional clauses: a sorted set of clauses
that must all match. Queries with equal forms match the same documents.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from wordweir.frames import (
    repartition_small_input,
    aggregate_by,
    with_expensive_columns,
)
from wordweir.functions import payloads
from wordweir.functions.sql import Sql, let
from wordweir.functions.text import is_blank, split_words, distinct_tokens, remove_words

REGISTRY_SCHEMA = (
    "query_id string, terms array<string>, min_match int, registered_at timestamp, "
    "last_seen_at timestamp, n_registrations bigint"
)


def parse_queries(records: DataFrame) -> DataFrame:
    """Validate ``payload``, adding ``query_id``, ``status``, ``terms`` and ``min_match``.

    ``status`` is ``ok`` or the first validation error: ``bad_json``, ``bad_type``, ``bad_terms`` or
    ``bad_minimum``. ``min_match`` defaults to the number of terms.
    """
    terms = payloads.get_json_field("_message", "terms", "array<string>")
    minimum = payloads.get_json_field("_message", "minimum-match", "int")
    minimum_type = payloads.get_json_field_type("_message", "minimum-match")
    # ARRAY<STRING> allows null elements. Nulls sort first, so checking the first element is enough.
    status = f"""CASE
        WHEN NOT {payloads.is_json_object("_message", "payload")} THEN 'bad_json'
        WHEN NOT lower({payloads.get_json_string_field("_message", "type")}) <=> '{payloads.QUERY_TYPE}'
            THEN 'bad_type'
        WHEN {payloads.get_json_field_type("_message", "terms")} <> 'ARRAY<STRING>'
            OR get(sort_array({terms}), 0) IS NULL THEN 'bad_terms'
        WHEN {minimum_type} <> if({minimum} IS NULL, 'VOID', 'BIGINT') THEN 'bad_minimum'
        ELSE 'ok' END"""
    parsed = with_expensive_columns(
        records, _message=payloads.parse_message("payload"), status=status
    )
    return parsed.selectExpr(
        *records.columns,
        f"{payloads.message_id('payload')} AS query_id",
        "status",
        f"if(status = 'ok', {terms}, NULL) AS terms",
        f"if(status = 'ok', coalesce({minimum}, size({terms})), NULL) AS min_match",
    )


def build_registry(messages: DataFrame) -> DataFrame:
    """Aggregate a topic's records into the query registry, parsing each distinct payload once."""
    aggregations = {
        "registered_at": "min(arrived_at)",
        "last_seen_at": "max(arrived_at)",
        "n_registrations": "count(DISTINCT msg_id)",
    }
    distinct_payloads = repartition_small_input(
        aggregate_by(messages, ["payload"], **aggregations), scan=messages
    )
    valid_queries = parse_queries(distinct_payloads).filter("status = 'ok'")
    return valid_queries.select("query_id", "terms", "min_match", *aggregations)


def terms_to_clauses(terms: Sql, stop_words: Collection[str]) -> Sql:
    """Compile terms into an array of ``struct<clause_no, occur, tokens>`` under the all-terms rule.

    The terms are parsed as if joined by AND without quotes: each word is a clause, which is a
    ``must`` if it is adjacent to an AND and a ``should`` otherwise. A blank term would leave a
    dangling AND, so such a query has no clauses.
    """
    words = f"""flatten(transform(
        transform({terms}, term -> {split_words("term")}),
        (words, term_no) -> transform(words, (word, word_no) -> named_struct(
            'is_next_to_and', (word_no = 0 AND term_no > 0)
                OR (word_no = size(words) - 1 AND term_no < size({terms}) - 1),
            'tokens', {remove_words(distinct_tokens("word"), stop_words)}))))"""
    clauses = f"""transform({words}, (word, clause_no) -> struct(
        clause_no, if(word.is_next_to_and, 'must', 'should') AS occur, word.tokens AS tokens))"""
    return f"""if(exists({terms}, term -> {is_blank("term")}),
                  array(),
                  filter({clauses}, clause -> size(clause.tokens) > 0))"""


def tokens_by_occur(clauses: Sql, occur: str) -> Sql:
    """Return the token sets of the clauses with the given ``occur``."""
    return f"filter({clauses}, clause -> clause.occur = '{occur}').tokens"


def clauses_to_form(clauses: Sql) -> Sql:
    """Return the ``must`` clauses if there are any, otherwise all ``should`` tokens as one clause."""
    must_tokens = tokens_by_occur(clauses, "must")
    should_tokens = tokens_by_occur(clauses, "should")
    return f"""CASE
        WHEN array_contains({clauses}.occur, 'must')
            THEN sort_array(array_distinct(transform({must_tokens}, tokens -> sort_array(tokens))))
        WHEN array_contains({clauses}.occur, 'should')
            THEN array(sort_array(array_distinct(flatten({should_tokens}))))
        ELSE array() END"""


def compile_clauses(queries: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one row per query, clause and alternative: ``query_id, clause_no, token, occur``."""
    clauses = queries.selectExpr(
        "query_id", f"inline({terms_to_clauses('terms', stop_words)})"
    )
    return clauses.selectExpr(
        "query_id", "clause_no", "explode(tokens) AS token", "occur"
    )


def compile_forms(queries: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Replace ``terms`` with ``form``, which is empty for a query without clauses."""
    form = let(
        clauses_to_form("clauses"), clauses=terms_to_clauses("terms", stop_words)
    )
    return with_expensive_columns(queries, form=form).drop("terms")


def filter_nonempty_forms(forms: DataFrame) -> DataFrame:
    """Drop compiled queries with an empty form, which can never match."""
    return forms.filter("size(form) > 0")
