"""Small synthetic input tables for the tests, including malformed payloads.

A small vocabulary and coarse timestamps make matches, ties and boundary cases frequent.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordweir.functions.stop_words import ANALYZER_STOP_WORDS, MINING_STOP_WORDS

START = datetime(2024, 3, 10, 5, tzinfo=UTC)
WORDS = (
    "tea tae teas team steam toast roast coffee Coffee cocoa rock roll rock-n-roll new york it's "
    "3.5 a_b café cafe\u0301 ЧАЙ チャイ 𝒳y the of and i don't ' span"
).split()
_NOISE_TOKENS = [
    "http://x.example/a",
    "(https://y)",
    "tea!",
    '"toast",',
    "😀",
    "a+b",
    "back\\slash",
    "$1",
]
_SPACES = [" "] * 12 + ["  ", "\t", "\n", "\u00a0", "\u3000"]
_MALFORMED_POSTS = [
    "",
    "  ",
    "tea",
    '"tea"',
    '["tea"]',
    '{"text": "cut o',
    '{"text": "tea"} toast',
    '{"text": "tea"}{"text": "toast"}',
    '{"text": "tea"},1]',
    "{'text': 'tea'}",
    '{"text": null, "lang": "en"}',
    '{"text": 35, "lang": "en"}',
    '{"text": ["tea"], "lang": "EN"}',
    '{"Text": "tea", "lang": "en"}',
    '{"user": {"text": "tea", "lang": "en"}}',
    ' {"text": "", "lang": "en"} ',
    '{"text": "?!", "lang": "en"}',
]
_MALFORMED_QUERIES = [
    None,
    "[]",
    '{"type": "terms-query", "terms": ["te',
    '{"terms": ["tea"]}',
    '{"type": " terms-query", "terms": ["tea"]}',
    '{"type": "terms-query"}',
    *(
        f'{{"type": "terms-query", "terms": {terms}}}'
        for terms in ('"tea"', "[]", '["a", 1]', '["a", null]')
    ),
    *(
        f'{{"type": "TERMS-query", "terms": ["tea", "roll"], "minimum-match": {min_match}}}'
        for min_match in (
            '"1"',
            "1.0",
            "true",
            "2147483648",
            "2147483647",
            "null",
            "-1",
        )
    ),
]
_OPERANDS = {
    "term": [*WORDS, "tea toast", "unheard"],
    "phrase": [
        "new york",
        "tea tea",
        "the tea of toast",
        "rock roll rock",
        "of the",
        "Tea, team",
    ],
    "wildcard": [
        "te*",
        "*oast",
        "*ea*",
        "T?a",
        "*",
        "???",
        "?y",
        "c*f*e",
        "a_*",
        "3?5",
        "",
        "t.a",
    ],
    "regex": [
        "te(a|am)s?",
        "[rt]oast",
        ".*e",
        "(co)+.*",
        "te(a",
        "a)(b",
        "t[^e]e|new",
        "cof{2}e+",
    ],
    "fuzzy": ["tea", "eta", "Taes", "tsaot", "cofefe", "чйа", "y𝒳", "", "new york"],
    "range": ["tea", "Team", "rock", "3", "", "я"],
    "geo": ["tea"],
    None: ["tea"],
}
_SEARCH_STRINGS = [
    None,
    "",
    "  ",
    "+tea -toast coffee",
    ' "new york"~2  te* ',
    "+/[rt]oast/ -/te./ tea tea",
    "eta~1 +[rock TO Tea] -{tea TO teas}",
    "+tea +t*m -cofefe~",
    "+rock +/t.*/ -eta~ -*e*",
    "-tea",
    "+the tea",
    "+/te(a/ tea",
    "tea AND toast",
    "+NOT~ tea",
    "AND* roll",
    "[OR TO z]",
    '"new york',
    '"new"york',
    '""',
    "tea~12",
    "tea\ttoast",
    "+-tea",
]
_COLUMNS = {
    "document_messages": "msg_id topic partition_no msg_offset msg_key payload arrived_at",
    "multilingual_messages": "msg_id topic partition_no msg_offset msg_key payload arrived_at",
    "query_messages": "msg_id topic partition_no msg_offset msg_key payload arrived_at",
    "feed_lines": "line_id file_name line_no line_text",
    "text_lines": "line_id file_name line_no line_text",
    "user_actions": "action_id user_id action_kind input_text published acted_at",
    "search_requests": "request_id search_text",
    "watch_phrases": "phrase_no phrase",
    "clause_queries": "query_no clauses registered_at",
    "query_strings": "string_no query_text",
    "worker_log": "entry_id run_id engine worker_id source_name msg_id handled_at",
    "throughput_samples": "sample_id trial_id engine n_queries sample_text",
    "stop_words": "word list_name",
    "documents": "doc_id text lang",
}
_CLAUSE_FIELDS = [
    (name, pa.string()) for name in ("occur", "kind", "operand", "upper_operand")
]
_COLUMN_TYPES = {
    "partition_no": pa.int32(),
    "n_queries": pa.int32(),
    "clauses": pa.list_(
        pa.struct(
            [*_CLAUSE_FIELDS, ("distance", pa.int32()), ("inclusive", pa.bool_())]
        )
    ),
}


def write(
    path: Path, table_name: str, rows: list[tuple], row_slice: slice = slice(None)
) -> None:
    """Write ``rows[row_slice]`` to Parquet, inferring the schema from all rows."""
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = zip(_COLUMNS[table_name].split(), zip(*rows))
    table = pa.table(
        {name: pa.array(values, _COLUMN_TYPES.get(name)) for name, values in columns}
    )
    pq.write_table(table[row_slice], path)


@cache
def tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(
        step: timedelta = timedelta(minutes=10), n_steps: int = 20
    ) -> datetime:
        return (
            START
            + step * rng.randrange(n_steps)
            + timedelta(microseconds=choice([0, 0, 0, 1500]))
        )

    def random_words(max_words: int) -> list[str]:
        return rng.choices(WORDS, k=rng.randint(1, max_words))

    def random_text(max_words: int = 9) -> str:
        if rng.random() < 0.12:
            return choice(
                [
                    "New York tea, tea and the toast",
                    "rock ' roll rock it's ЧАЙ 𝒳y 😀 team",
                ]
            )
        tokens = [
            choice(_NOISE_TOKENS) if rng.random() < 0.1 else word
            for word in random_words(max_words)
        ]
        return "".join(choice(_SPACES) + token for token in tokens)

    def random_post() -> str:
        return json.dumps(
            {"text": random_text(), "lang": choice(["en", "en", "fr"])},
            ensure_ascii=choice([0, 1]),
        )

    def make_query(terms: list[str], min_match: int) -> str:
        return json.dumps(
            {"type": "terms-query", "terms": terms, "minimum-match": min_match}
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8) + [rows[-1]] * (len(rows) // 2)

    def make_message_rows(topic: str, payloads: list[str | None]) -> list[tuple]:
        keys = [None, "", "ann", "bo", "cy"]
        return add_duplicates(
            [
                (
                    i,
                    topic,
                    choice([0, 0, 1]),
                    choice([i, i // 2, i * 900]),
                    choice(keys),
                    p,
                    random_timestamp(),
                )
                for i, p in enumerate(payloads)
            ]
        )

    def make_line_rows(texts: list[str]) -> list[tuple]:
        return [(i, f"file-{i % 3}", i // 3 + 1, line) for i, line in enumerate(texts)]

    def random_clause(kinds: list) -> tuple | None:
        kind = choice(kinds)
        operand, upper_operand = (choice([*_OPERANDS[kind], None]) for _ in range(2))
        occur = choice(["must", "should"] * 4 + ["must_not", "must_not", "MUST", None])
        options = (choice([None, -1, 0, 1, 2, 5]), choice([None, True, False]))
        return (
            None
            if rng.random() < 0.03
            else (occur, kind, operand, upper_operand, *options)
        )

    def random_sample_text() -> str:
        sampled_at = random_timestamp(timedelta(seconds=5), 60) + timedelta(minutes=58)
        valid = f"({sampled_at:%Y-%m-%d %H:%M:%S}:000, {choice([7, -8])}, {choice([0, 10, 25])})"
        malformed = [
            valid[:20],
            valid + "\n",
            valid.replace("03-10", "02-30"),
            valid.replace(" 0", " 3"),
        ]
        return choice(malformed) if rng.random() < 0.1 else valid

    input_texts = [" ".join(random_words(2)) for _ in range(12)]
    input_texts += [
        "",
        "tea  toast",
        'tea\t"\\/\x7f',
        "TEA",
        "tea",
        "tea team",
        "span $1 a+b",
    ]
    term_lists = [random_words(3) for _ in range(60)] + [
        ["New York"],
        ["new york", "tea of toast"],
    ]
    term_lists += [
        ["tea", "tea"],
        ["the"],
        ["tea", ""],
        ["the", "of tea"],
        ["unheard", "tea"],
    ]
    query_payloads = [
        make_query(terms, rng.randint(0, 3)) + choice(["", "\n"])
        for terms in term_lists
    ]
    query_payloads += [
        make_query(t.lower().split(" "), t.count(" ") + 1) for t in input_texts[1:]
    ] * 3
    actions = [
        (
            i,
            choice(["hot", "hot", "u1", "u2", f"u{i % 9}"]),
            choice(["subscribe"] * 8 + ["clear", "Clear"]),
            choice([*input_texts, None]),
            choice([True] * 6 + [False, None]),
            random_timestamp(),
        )
        for i in range(150)
    ]
    clause_lists = [None, []] + [
        [random_clause(kinds) for _ in range(rng.randint(1, 3))]
        for kinds in [list(_OPERANDS)] * 90 + [["term"]] * 30
    ]
    source_names = [
        "document-reader",
        "QUERY-reader",
        "query-document",
        "heartbeat",
        None,
    ]
    log_entries = [
        (
            i,
            i % 2,
            choice(["embedded", "remote"]),
            i % 5,
            choice(source_names),
            choice([i, 3, None]),
        )
        + (random_timestamp(timedelta(seconds=5), 50),)
        for i in range(120)
    ]
    samples = [
        (
            i,
            i % 4,
            choice(["embedded", "remote"]),
            choice([None, 0, 10, 1000]),
            random_sample_text(),
        )
        for i in range(250)
    ]
    return {
        "document_messages": make_message_rows(
            "documents",
            [None, *_MALFORMED_POSTS, *(random_post() + "\n" for _ in range(140))],
        ),
        "query_messages": make_message_rows(
            "queries", _MALFORMED_QUERIES + query_payloads
        ),
        "feed_lines": make_line_rows(
            _MALFORMED_POSTS + [random_post() for _ in range(300)]
        ),
        "text_lines": make_line_rows(
            ["", "\u3000", *(random_text() + choice(_SPACES) for _ in range(150))]
        ),
        "user_actions": add_duplicates(actions),
        "search_requests": list(
            enumerate(
                [
                    None,
                    " ",
                    "unheard tea",
                    " ".join(WORDS),
                    *(random_text(5) for _ in range(40)),
                ]
            )
        ),
        "watch_phrases": list(
            enumerate([None, "?", "Cocoa!", "Cocoa!", random_text(2), random_text(2)])
        ),
        "clause_queries": [
            (i, clauses, random_timestamp()) for i, clauses in enumerate(clause_lists)
        ],
        "query_strings": list(enumerate(_SEARCH_STRINGS * 2)),
        "worker_log": add_duplicates(log_entries),
        "throughput_samples": [
            *samples,
            (999, 9, "idle", 5, "(2024-03-10 05:00:00:000, 1, 3)"),
        ],
        "stop_words": [(word, "analyzer") for word in sorted(ANALYZER_STOP_WORDS)]
        + [(word, "mining") for word in sorted(MINING_STOP_WORDS)],
        "documents": [
            (
                i,
                choice([random_text(300), random_text(300), None]),
                choice(["en", "en", "de", None]),
            )
            for i in range(30)
        ],
    }
