"""Parse user-entered search strings into clauses and steps for matching.

Three dialects are supported: flat lists of clauses, nested Boolean expressions over words, and the
full syntax. A single regex splits each string into items; window functions partitioned by
``string_no`` then pair up the parentheses. Strings that are invalid in a dialect produce no rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns, with_expensive_columns
from wordweir.functions.edits import MAX_EDITS
from wordweir.functions.groups import CLOSE, OPEN
from wordweir.functions.sql import Sql, is_in, let, quote
from wordweir.functions.text import TOKEN_PATTERN
from wordweir.operators.clauses import NEVER, is_void, normalize_clause
from wordweir.operators.compound import EVERYTHING

# Documents have only this one field.
TEXT_FIELD = "text"

# A flat item is an optional sign and a body, delimited by spaces. The body patterns are, in order:
# word (optionally fuzzy), wildcard, phrase, regex, inclusive range and exclusive range.
_FLAT_WORD_CHARS = r"\p{L}\p{M}\p{N}_'.\-"
_FLAT_WORD = (
    rf"(?!(?:AND|OR|NOT)(?![{_FLAT_WORD_CHARS}]))[\p{{L}}\p{{N}}][{_FLAT_WORD_CHARS}]*+"
)
_FLAT_BODIES = (
    rf"{_FLAT_WORD}(?:~[0-9]?)?",
    rf"(?=[{_FLAT_WORD_CHARS}]*+[*?])[\p{{L}}\p{{N}}*?][{_FLAT_WORD_CHARS}*?]*+",
    r'"[^"]++"(?:~[0-9])?',
    r"/[^/]++/",
    rf"\[{_FLAT_WORD} TO {_FLAT_WORD}\]",
    rf"\{{{_FLAT_WORD} TO {_FLAT_WORD}\}}",
)
_FLAT_ITEM = rf" *+[+-]?+({'|'.join(_FLAT_BODIES)})(?: ++|\z)"

# A nested item is a word or parenthesis, together with its preceding operator.
_NESTED_ITEM = r" *+(?:(AND|OR)(?=[ (]) *+(?:(NOT)(?=[ (]) *+)?+)?+([()]|[^ ()]++) *+"

# _FULL_ITEM matches, line by line: a Boolean operator (joiner), a modifier, a field, the body, and
# boosts around a tilde. Only the body is required. _FULL_ITEM_GROUPS names the capture groups.
_TERM_CHAR = r'(?:[^\s!():^\[\]"{}~\\/]|\\.)'
_WORD = rf"(?![+-]|(?:AND|OR|NOT|&&|\|\|)(?!{_TERM_CHAR})){_TERM_CHAR}++"
_QUOTED = r'"(?:[^"\\]|\\.)*+"'
_BOUND = rf"{_QUOTED}|[^\s\]}}]++"
_RANGE = rf"[\[{{]\s*+({_BOUND})\s++TO\s++({_BOUND})\s*+[\]}}]"
_NUMBER = r"[0-9]++(?:\.[0-9]++)?+"
_BOOST = rf"(?:\^{_NUMBER})?+"
_FULL_ITEM = (
    rf"(?sU)\s*+(?:(AND|OR|&&|\|\|)(?!{_TERM_CHAR})\s*+)?+"
    rf"(?:(NOT(?!{_TERM_CHAR})|[+!-](?!\s))\s*+)?+"
    rf"(?:({_WORD})\s*+:\s*+)?+"
    rf"(\((?![~^])|\)(?!~)|{_QUOTED}|/(?:[^/\\]|\\.)*+/|{_RANGE}|{_WORD}|[+!-](?=\s))"
    rf"{_BOOST}(~(?:{_NUMBER})?+)?+{_BOOST}\s*+"
)
_FULL_ITEM_GROUPS = ("joiner", "modifier", "field", "body", "low", "high", "tilde")
_MAX_UNICODE_CHAR = "\U0010ffff"

_DEPTH_DELTA = "CASE body WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END"
_POSITION_WINDOW = "OVER (PARTITION BY string_no ORDER BY pos)"
# Within one nesting level, a closing parenthesis directly follows its matching opening one.
_SIBLING_WINDOW = "OVER (PARTITION BY string_no, level ORDER BY pos)"
_DELIMITED_KINDS = f"""
    WHEN body = '(' THEN '{OPEN}'
    WHEN body = ')' THEN '{CLOSE}'
    WHEN startswith(body, '"') THEN 'phrase'
    WHEN startswith(body, '/') THEN 'regex'
    WHEN left(body, 1) IN ('[', '{{') THEN 'range'"""


def parse_flat(strings: DataFrame) -> DataFrame:
    """Add ``clauses`` for strings such as ``+word -"two words"~2 pre* /re/ word~1 [a TO b]``.

    ``clauses`` is null when ``query_text`` is not valid flat syntax.
    """
    clause = let(
        rf"""struct(
            CASE sign WHEN '+' THEN 'must' WHEN '-' THEN 'must_not' ELSE 'should' END AS occur,
            kind,
            regexp_extract(body, r'(?<=^")[^"]+|(?<=^/)[^/]+|[^"/\[{{ ~]+', 0) AS operand,
            if(kind = 'range', regexp_extract(body, r' ([^ ]+).\z', 1), NULL) AS upper_operand,
            coalesce(try_cast(regexp_extract(body, r'~([0-9])\z', 1) AS int),
                     CASE kind WHEN 'fuzzy' THEN {MAX_EDITS} WHEN 'phrase' THEN 0 END) AS distance,
            if(kind = 'range', startswith(body, '['), NULL) AS inclusive)""",
        sign="left(ltrim(item), 1)",
        body=f"regexp_extract(item, {quote(_FLAT_ITEM)}, 1)",
        kind=f"""CASE {_DELIMITED_KINDS}
            WHEN contains(body, '~') THEN 'fuzzy'
            WHEN rlike(body, '[*?]') THEN 'wildcard'
            ELSE 'term' END""",
    )
    return with_expensive_columns(
        strings, clauses=f"transform({_split_query_text(_FLAT_ITEM)}, item -> {clause})"
    )


def parse_nested(strings: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Parse strings such as ``(a OR b) AND NOT (c AND d)`` into ``string_no, steps``.

    Each parenthesised group uses either OR, or AND and AND NOT. Each word must be a single token
    and must not be a stop word.
    """
    single_token_pattern = quote(rf"^{TOKEN_PATTERN}\z")
    is_word = f"""rlike(lower(body), {single_token_pattern}) AND NOT {is_in("lower(body)", stop_words)}
                  AND body NOT IN ('AND', 'OR', 'NOT')"""
    items = with_columns(
        _explode_items(strings, _NESTED_ITEM, ("joiner", "modifier", "body")),
        is_valid=f"""body = ')' OR (
            (body = '(' OR ({is_word}))
            AND (modifier = '' OR joiner = 'AND')
            AND (is_first OR (joiner <> '' AND lag(joiner) {_SIBLING_WINDOW} IN ('', joiner))))""",
        raw=f"""(occur, CASE {_DELIMITED_KINDS} ELSE 'term' END AS kind, body AS operand,
                 '' AS upper_operand, 0 AS distance, true AS inclusive)""",
    )
    return _collect_steps(items, stop_words)


def parse_full(strings: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Parse strings in the full search syntax into ``string_no, steps``.

    * Clauses and groups are optional unless prefixed with ``+`` or adjacent to ``AND`` or ``&&``.
      ``-``, ``!`` and ``NOT`` exclude them. Operators have no precedence; parentheses form groups.
    * A clause is a word, ``"phrase"~slop``, wildcard, ``/regex/``, ``word~edits``, a range with
      any mix of brackets and ``*`` for an open bound, or ``*:*`` to match all documents. A fraction
      after a fuzzy word is the minimum similarity: the share of characters that must be unchanged.
    * ``text:`` may precede a clause or group. Other fields match no documents.
    * A backslash escapes the next character. Boosts are accepted but do not affect matching.
    """
    scoped_items = with_columns(
        _explode_items(strings, _FULL_ITEM, _FULL_ITEM_GROUPS),
        scope=f"sum(if(field = '', 0, {_DEPTH_DELTA})) {_POSITION_WINDOW}",
    )
    inherited_field = """last(if(body = '(', nullif(field, ''), NULL), true)
                   OVER (PARTITION BY string_no, scope ORDER BY pos)"""
    items = with_columns(
        scoped_items,
        field=_unescape(
            f"coalesce(nullif(field, ''), {inherited_field}, '{TEXT_FIELD}')"
        ),
        inside="substr(body, 2, length(body) - 2)",
        number="try_cast(substr(tilde, 2) AS decimal(15, 6))",
    )
    # Tokens never contain a literal * or ?, so a wildcard with an escaped one can never match.
    kind = rf"""CASE
        WHEN field = '*' AND body = '*' THEN '{EVERYTHING}'
        WHEN field <> '{TEXT_FIELD}' AND {_DEPTH_DELTA} = 0 THEN '{NEVER}'
        {_DELIMITED_KINDS}
        WHEN rlike(regexp_replace(body, r'(?s)\\.', ''), '[*?]')
            THEN if(rlike(replace(body, r'\\'), r'\\[*?]'), '{NEVER}', 'wildcard')
        WHEN tilde <> '' THEN 'fuzzy'
        ELSE 'term' END"""
    raw_clause = f"""struct(
        occur,
        kind,
        CASE kind WHEN 'phrase' THEN {_unescape("inside")} WHEN 'regex' THEN inside
                  WHEN 'range' THEN {_parse_range_bound("low", "")} ELSE {_unescape("body")} END AS operand,
        {_parse_range_bound("high", _MAX_UNICODE_CHAR)} AS upper_operand,
        int(if(kind = 'fuzzy' AND number > 0 AND number < 1,
               (1 - number) * length({_unescape("body")}), number)) AS distance,
        startswith(body, '[') AS inclusive)"""
    return _collect_steps(
        with_columns(items, raw=let(raw_clause, kind=kind), is_valid="true"), stop_words
    )


def _split_query_text(item_pattern: str) -> Sql:
    """Split ``query_text`` into consecutive ``item_pattern`` matches; null unless fully matched."""
    anchored_pattern = quote(rf"\G{item_pattern}")
    return let(
        "if(size(items) > 0 AND array_join(items, '') = query_text, items, NULL)",
        items=f"regexp_extract_all(query_text, {anchored_pattern}, 0)",
    )


def _parse_range_bound(bound: Sql, unbounded_value: str) -> Sql:
    unquoted = rf"""regexp_replace({bound}, r'(?s)^"(.*)"\z', '$1')"""
    return f"if({bound} = '*', {quote(unbounded_value)}, {_unescape(unquoted)})"


def _unescape(text: Sql) -> Sql:
    return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"


def _explode_items(
    strings: DataFrame, item_pattern: str, group_names: tuple[str, ...]
) -> DataFrame:
    """Explode strings into one row per clause or parenthesis, with its ``occur``.

    Capture groups become the columns in ``group_names``. A closing parenthesis inherits the
    prefixes (joiner, modifier, field) of its matching opening one.
    """
    prefix_columns = group_names[: group_names.index("body")]
    exploded = strings.selectExpr(
        "string_no", f"posexplode({_split_query_text(item_pattern)}) AS (pos, item)"
    )
    group_exprs = (
        f"regexp_extract(item, {quote(item_pattern)}, {index}) AS {name}"
        for index, name in enumerate(group_names, 1)
    )
    items = with_columns(
        exploded.selectExpr("string_no", "pos", *group_exprs),
        is_first=f"lag(body, 1, '(') {_POSITION_WINDOW} = '('",
        level=f"sum({_DEPTH_DELTA}) {_POSITION_WINDOW} - int(body = '(')",
        next_joiner=f"lead(joiner) {_POSITION_WINDOW}",
    )
    paired_items = with_columns(
        items,
        is_placed_well=f"""level >= 0 AND if(body = ')',
            NOT is_first AND concat({", ".join(prefix_columns)}) = '', NOT is_first OR joiner = '')""",
        **{
            column: f"if(body = ')', lag({column}) {_SIBLING_WINDOW}, {column})"
            for column in prefix_columns
        },
    )
    return with_columns(
        paired_items,
        occur="""CASE
            WHEN modifier IN ('-', '!', 'NOT') THEN 'must_not'
            WHEN modifier = '+' OR joiner IN ('AND', '&&') OR next_joiner IN ('AND', '&&')
                THEN 'must'
            ELSE 'should' END""",
    )


def _collect_steps(items: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Collect the steps of each valid string, dropping void clauses and any groups left empty."""
    step = normalize_clause(
        "raw", stop_words, "endswith(body, ']')", (OPEN, CLOSE, EVERYTHING)
    )
    is_non_void_clause = f"({_DEPTH_DELTA} = 0 AND NOT {is_void('step')})"
    with_running_count = with_columns(
        with_columns(items, step=step),
        so_far=f"count_if({is_non_void_clause}) {_POSITION_WINDOW}",
    )
    keep_condition = f"""CASE body WHEN '(' THEN lead(so_far) {_SIBLING_WINDOW} > so_far
                            WHEN ')' THEN lag(so_far) {_SIBLING_WINDOW} < so_far
                            ELSE {is_non_void_clause} END"""
    steps_per_string = aggregate_by(
        with_columns(with_running_count, is_kept=keep_condition),
        ["string_no"],
        steps="sort_array(collect_list(if(is_kept, (pos, step), NULL))).step",
        is_valid=f"bool_and(is_valid AND is_placed_well) AND sum({_DEPTH_DELTA}) = 0",
    )
    return steps_per_string.filter("is_valid").drop("is_valid")
