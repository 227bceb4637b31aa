"""Test row-level expressions against handwritten cases and brute force. All text is synthetic."""

import json
import random
import re
from datetime import UTC, datetime
from itertools import product

import pytest
import regex

from tests.helpers import evaluate_expression
from wordweir.functions import clock, payloads, text, word_break
from wordweir.functions.sql import let, quote


def enumerate_words(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(word)
        for n in range(max_length + 1)
        for word in product(alphabet, repeat=n)
    ]


def test_tokenize(spark):
    cases = {
        "#Tag it's 3.5 a-b.": ["tag", "it's", "3.5", "a", "b"],
        "a..b 'c’d' _": ["a", "b", "c’d", "_"],
        "CAFE\u0301 ЧАЙ😀チャイ": ["cafe\u0301", "чай", "チャイ"],
        "?!": [],
        "x." * 50_000: ["x." * 49_999 + "x"],
    }
    assert evaluate_expression(spark, text.tokenize("t"), "t string", cases) == list(
        cases.values()
    )


def test_mining_removes_urls_then_stop_words_then_apostrophes(spark):
    words_expr = text.extract_mining_words(text.clean_for_mining("t"), {"the", "its"})
    posts = [
        "The TEA:httpss://x.example/a,b pot, it's ' its\u3000\"3.5\"!",
        " http://x ",
    ]
    assert evaluate_expression(spark, words_expr, "t string", posts) == [
        ["tea:pot", "its", "", "35"],
        [],
    ]


def test_quote_round_trips_special_characters(spark):
    literals = ["it's", "\\", "\\u0041", "${spark.app.name}", "a\nb", "\\%_", "--", "𝒳"]
    assert list(spark.range(1).selectExpr(*map(quote, literals)).first()) == literals


def test_query_payload_matches_json_dumps(spark):
    characters = [*map(chr, range(0x180)), "\u2028", "\uffff", "😀", "\U0010ffff"]
    term_lists = [[c, f"a{c}\\{c}"] for c in characters] + [[""], ["", "%s", "$0"]]
    assert evaluate_expression(
        spark, payloads.build_query_payload("ts"), "ts array<string>", term_lists
    ) == [
        json.dumps({"type": "terms-query", "terms": terms, "minimum-match": len(terms)})
        for terms in term_lists
    ]


def test_message_must_be_a_single_strict_json_object(spark):
    valid = [
        "{}",
        ' \t{"a": [1, {"b": null}], "c": 1e999}\r\n',
        '{"a": 1' + "0" * 60 + "}",
    ]
    # Intentionally malformed payloads.
    invalid = [
        None,
        "",
        "[{}]",
        "1",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        '{"a": 1,}',
        "{a: 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "\ufeff{}",
        "{} // note",
    ]
    is_valid = let(payloads.is_json_object("m", "p"), m=payloads.parse_message("p"))
    assert evaluate_expression(spark, is_valid, "p string", valid + invalid) == [
        p in valid for p in valid + invalid
    ]


def test_clock_uses_utc_and_handles_pre_epoch_timestamps(crowded_spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 1, 999_999, UTC),
        datetime(1969, 12, 31, 23, 5, 0, 0, UTC),
    ]
    expr = f"{clock.format_utc('m')} || '/' || {clock.format_utc(clock.slot_start('m', clock.HOUR))}"
    assert evaluate_expression(crowded_spark, expr, "m timestamp", timestamps) == [
        "2024-03-10 02:30:01:999/2024-03-10 02:00:00:000",
        "1969-12-31 23:05:00:000/1969-12-31 23:00:00:000",
    ]


@pytest.fixture(scope="module")
def word_pairs() -> list[tuple[str, str]]:
    """Return all pairs of short words, plus longer pairs that differ by up to three random edits."""
    rng = random.Random(0)

    def apply_edit(word: str) -> str:
        pos = rng.randint(0, len(word))
        char = rng.choice("ab𝒳d")
        replacement, n_replaced = rng.choice(
            [(char, 0), (char, 1), ("", 1), (word[pos : pos + 2][::-1], 2)]
        )
        return word[:pos] + replacement + word[pos + n_replaced :]

    long_words = [
        "".join(rng.choices("ab𝒳d", k=rng.randint(4, 14))) for _ in range(2000)
    ]
    short_pairs = list(product(enumerate_words("ab𝒳", 3), enumerate_words("ab𝒳", 4)))
    return short_pairs + [
        (w, apply_edit(apply_edit(apply_edit(w) if i % 4 == 0 else w)))
        for i, w in enumerate(long_words)
    ]


def test_word_break_tokens_and_types(spark):
    sample = (
        "Can't pay 1,000.50 for a.1 v2_β, 東京のタワー ไทยด\u0e35 __ 😀 " + "x" * 600
    )
    tokens = word_break.break_words("t")
    token_type = word_break.token_type("token")
    typed_tokens = f"transform({tokens}, token -> token || ':' || {token_type})"
    assert evaluate_expression(spark, typed_tokens, "t string", [sample])[0] == [
        *"can't:word pay:word 1,000.50:number for:word a:word 1:number v2_β:word".split(),
        *"東:ideograph 京:ideograph の:hiragana タワー:katakana ไทยด\u0e35:unspaced".split(),
        *(f"{'x' * length}:word" for length in (255, 255, 90)),
    ]


def test_hebrew_word_keeps_apostrophe_after_many_combining_marks(spark):
    word = "ש" + "\u05b8" * 100 + "'"
    assert evaluate_expression(
        spark, word_break.break_words("t"), "t string", [f"{word}1"]
    ) == [[word, "1"]]


def test_word_break_matches_reference_implementation(spark):
    class_codes = {
        "ALetter": "A",
        "Hebrew_Letter": "H",
        "Numeric": "N",
        "Katakana": "K",
        "ExtendNumLet": "_",
        "MidLetter": ":",
        "MidNum": ",",
        "MidNumLet": ".",
        "Single_Quote": "'",
        "Double_Quote": '"',
    }
    # UAX #29 rules WB5 to WB13b: the classes before and after a position with no word boundary.
    no_break_rules = [
        ("[AHN]", "[AHN]"),
        ("[AH]", "[:.'][AH]"),
        ("[AH][:.']", "[AH]"),
        ("H", "'|\"H"),
        ('H"', "H"),
        ("N[,.']", "N"),
        ("N", "[,.']N"),
        ("K", "K"),
        ("[AHNK_]", "_"),
        ("_", "[AHNK]"),
    ]

    def segment_by_rules(sample: str) -> list[str]:
        units = regex.findall(r".[\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}]*", sample)
        classes = "".join(
            next(
                (
                    c
                    for name, c in class_codes.items()
                    if regex.match(rf"\p{{WB={name}}}", unit)
                ),
                " ",
            )
            for unit in units
        )
        segments = []
        for pos, unit in enumerate(units):
            before, after = classes[:pos], classes[pos:]
            no_break = any(
                re.search(f"{a}$", before) and re.match(b, after)
                for a, b in no_break_rules
            )
            segments.append(segments.pop() + unit if no_break else unit)
        return [
            segment for segment in segments if regex.search(r"[\pL\p{Nd}]", segment)
        ]

    rng = random.Random(0)
    alphabet = "aaя한אא17٣タ東の_:,;.’'\"\u0301\u00ad\u200d -😀"
    samples = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(6000)]
    results = evaluate_expression(
        spark, word_break.break_words("t"), "t string", samples
    )
    assert [
        (s, actual)
        for s, actual in zip(samples, results)
        if actual != segment_by_rules(s)
    ] == []
