"""Tests for parsing and matching search strings. All examples are synthetic."""

import random
import re
from tests.helpers import create_df, reference_tokenize
from wordweir.functions.stop_words import ANALYZER_STOP_WORDS
from wordweir.operators import search_strings
from wordweir.operators.documents import sequenced

STOP_WORDS = {"the", "of", "and"}


def accepted(spark, parse, strings) -> list[str]:
    queries_df = create_df(
        spark, "string_no bigint, query_text string", enumerate(strings)
    )
    return [strings[row.string_no] for row in parse(queries_df, STOP_WORDS).collect()]


def test_parse_flat_extracts_clauses(spark):
    query_text = (
        ' +Tea -"new york"~2 "a~1" te?m* /t(e|a) +/ tea~ x-1~0 [TO TO b] {a TO b} '
    )
    (row,) = search_strings.parse_flat(
        create_df(spark, "query_text string", [query_text])
    ).collect()
    assert list(map(tuple, row.clauses)) == [
        ("must", "term", "Tea", None, None, None),
        ("must_not", "phrase", "new york", None, 2, None),
        ("should", "phrase", "a~1", None, 0, None),
        ("should", "wildcard", "te?m*", None, None, None),
        ("should", "regex", "t(e|a) +", None, None, None),
        ("should", "fuzzy", "tea", None, 2, None),
        ("should", "fuzzy", "x-1", None, 0, None),
        ("should", "range", "TO", "b", None, True),
        ("should", "range", "a", "b", None, False),
    ]


def test_parse_nested_rejects_invalid_expressions(spark):
    invalid = [
        None,
        "",
        " ",
        "()",
        "(x",
        "x)",
        ")x(",
        "x y",
        "(x)(y)",
        "x AND",
        "AND x",
        "NOT x",
    ]
    invalid += [
        "x AND y OR z",
        "x OR (y) AND z",
        "x OR NOT y",
        "x AND NOT NOT y",
        "x AND AND y",
    ]
    invalid += [
        "(x AND) y",
        "x AND (OR y)",
        "x and y",
        "x AND the",
        "x-y",
        "x*",
        "x\tOR y",
        "OR",
    ]
    assert accepted(spark, search_strings.parse_nested, [*invalid, "ORE"]) == ["ORE"]


def reference_expression_matches(
    query_text: str, inverted_index: dict[str, set[int]]
) -> set[int]:
    """Evaluate a nested expression on sets, innermost parentheses first; empty if it is invalid."""

    def evaluate_group(items: list) -> set[int]:
        operands, operators = items[::2], items[1::2]
        if len(items) % 2 == 0 or not all(
            isinstance(operand, set) for operand in operands
        ):
            raise ValueError(query_text)
        if not any(
            all(op in allowed for op in operators)
            for allowed in (["OR"], ["AND", "AND NOT"])
        ):
            raise ValueError(query_text)
        result = operands[0]
        for operator, right in zip(operators, operands[1:]):
            result = {
                "OR": result | right,
                "AND": result & right,
                "AND NOT": result - right,
            }[operator]
        return result

    stack = [[]]
    try:
        for token in re.findall(
            r"AND NOT(?=[ (])|[()]|[^ ()]+", re.sub(" +", " ", query_text)
        ):
            is_term = (
                reference_tokenize(token) == [token.lower()]
                and token.lower() not in ANALYZER_STOP_WORDS
            )
            if token == "(":
                stack.append([])
            elif token == ")":
                stack[-2].append(evaluate_group(stack.pop()))
            else:
                stack[-1].append(
                    inverted_index.get(token.lower(), set()) if is_term else token
                )
        (root_group,) = stack
        return evaluate_group(root_group)
    except (ValueError, IndexError):
        return set()


def test_parse_full_rejects_malformed_strings(spark):
    malformed = [
        None,
        "",
        '"open',
        "/open",
        "[a TO",
        "(a",
        "a)",
        "()",
        "a AND",
        "OR a",
        "a -",
        "a^",
    ]
    malformed += ["a AND OR b", "text:", "a \\", "+-a", "(a)~2", "(^2 a)", "a || && b"]
    assert accepted(spark, search_strings.parse_full, [*malformed, "a"]) == ["a"]
