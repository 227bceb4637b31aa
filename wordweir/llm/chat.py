"""Format chat turns as training text with a loss mask, using only Spark SQL expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[SEP]Anyone there?[/INST][ANSWER]Yes.</s>

Consecutive turns with the same role are merged into one message, separated by ``[SEP]``. Control
strings in the content are escaped by inserting an escape character after their first character.
This prevents content from injecting a turn and lets every turn be parsed back losslessly.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns, with_expensive_columns
from wordweir.functions.sql import Sql, let, quote
from wordweir.scaling.joins import Measured, lookup_join, measure
from wordweir.scaling.ordering import add_running_aggregates
from wordweir.session import materialize

BEGIN = "<s>"
SEPARATOR = "[SEP]"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"
# Opening and closing markers by role. Other role names go between the first two FALLBACK_MARKERS.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
FALLBACK_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
TURNS_PER_PART = 1024

_MESSAGE_DELIMITERS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
]
_EMPTY_MESSAGES = "CAST(array() AS array<struct<role string, texts array<string>>>)"
_LAST_PART = 2**63 - 1
_IS_SINGLE_PART = "role_before IS NULL AND role_after IS NULL"


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, text, loss_mask``.

    The mask has one character per text character: 1 for assistant content, otherwise 0. Each
    conversation is split into one row per ``turns_per_part`` turn numbers, so no task has to collect
    an unbounded conversation. If null or duplicate turn numbers would make a part exceed that size,
    the conversation's turns are renumbered sequentially. Concatenating the parts in order gives the
    same text and mask for any ``turns_per_part``: only the first part has ``<s>``, and a message
    may span parts.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Long
    texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    return _format_parts(turns, turns_per_part).select(
        "conv_id", "part", "text", "loss_mask"
    )


def _format_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Format each part, including ``role_before`` and ``role_after`` (null at conversation boundaries)."""
    # Wrapping the join key in a struct makes the join null-safe.
    keyed_turns = turns.selectExpr(
        f"struct(conv_id, {_part_index(turns_per_part)} AS part) AS place",
        """struct(turn, coalesce(string(role), '') AS role,
                  coalesce(string(text), '') AS text) AS turn""",
    )
    adjacent_roles = _find_adjacent_roles(keyed_turns, turns_per_part)
    if adjacent_roles.facts["is_any_overfull"]:
        keyed_turns = _renumber_oversized_conversations(
            keyed_turns, adjacent_roles, turns_per_part
        )
        adjacent_roles = _find_adjacent_roles(keyed_turns, turns_per_part)
    # Append the turn to the last message if the roles match; otherwise start a new message.
    append_turn = let(
        f"""array_append(slice(messages, 1, size(messages) - int(goes_on)), struct(
                turn.role AS role,
                array_append(if(goes_on, latest.texts, array()), said) AS texts))""",
        said=escape("turn.text"),
        latest="try_element_at(messages, -1)",
        goes_on="latest.role <=> turn.role",
    )
    parts = aggregate_by(keyed_turns, ["place"], turns="sort_array(collect_list(turn))")
    merged = with_expensive_columns(
        parts.join(adjacent_roles.join_side(), "place", "left"),
        messages=f"aggregate(turns, {_EMPTY_MESSAGES}, (messages, turn) -> {append_turn})",
    )

    def build_mask(text: Sql, mask_char: Sql = "'0'") -> Sql:
        return f"repeat({mask_char}, length({text}))"

    text = _render_template(marker=str, content=str)
    mask = _render_template(
        build_mask,
        lambda text: build_mask(text, "if(message.role = 'assistant', '1', '0')"),
    )
    return merged.selectExpr(
        "place.*",
        f"{text} AS text",
        f"{mask} AS loss_mask",
        "role_before",
        "role_after",
    )


def _find_adjacent_roles(keyed_turns: DataFrame, turns_per_part: int) -> Measured:
    """Find the roles immediately before and after each part of a multi-part or oversized conversation."""
    turn_and_role = "struct(turn.turn, turn.role)"
    boundary_roles = aggregate_by(
        keyed_turns,
        ["place"],
        opens=f"min({turn_and_role}).role",
        closes=f"max({turn_and_role}).role",
        is_overfull=f"count(*) > {turns_per_part}",
    )
    window = "OVER (PARTITION BY place.conv_id ORDER BY place.part)"
    adjacent_exprs = (
        f"lag(closes) {window} AS role_before",
        f"lead(opens) {window} AS role_after",
    )
    adjacent_roles = boundary_roles.selectExpr("place", "is_overfull", *adjacent_exprs)
    return measure(
        adjacent_roles.filter(f"is_overfull OR NOT ({_IS_SINGLE_PART})"),
        is_any_overfull="bool_or(is_overfull)",
    )


def _renumber_oversized_conversations(
    keyed_turns: DataFrame, adjacent_roles: Measured, turns_per_part: int
) -> DataFrame:
    """Renumber the turns of conversations that have an oversized part, using a distributed sort."""
    conv_key = "struct(place.conv_id) AS conversation"
    oversized_keys = adjacent_roles.derive(
        adjacent_roles.rows.filter("is_overfull").selectExpr(conv_key).distinct()
    )
    oversized_turns, other_turns = (
        lookup_join(
            keyed_turns.selectExpr("*", conv_key), oversized_keys, ["conversation"], how
        )
        for how in ("semi", "anti")
    )
    # Add a unique tiebreaker so that the sort can spread duplicate rows across partitions.
    with_row_ids = materialize(
        with_columns(oversized_turns, row_no="monotonically_increasing_id()")
    )
    sort_keys = ["turn.turn IS NULL", "turn", "row_no"]
    renumbered = add_running_aggregates(
        with_row_ids, ["conversation"], sort_keys, n_before=("sum", "1")
    )
    return other_turns.drop("conversation").union(
        renumbered.selectExpr(
            f"struct(place.conv_id, n_before DIV {turns_per_part} AS part)",
            "struct(n_before AS turn, turn.role, turn.text)",
        )
    )


def parse_turns(text: Sql) -> Sql:
    """Parse a complete formatted conversation into the ``role`` and ``text`` of each original turn."""
    openers = [*(opener for opener, _ in ROLE_MARKERS.values()), FALLBACK_MARKERS[0]]
    messages = f"split({text}, {quote(f'(?={_regex_alternation(openers)})')})"
    role_cases = (
        f"WHEN startswith(message, {quote(opener)}) THEN '{role}'"
        for role, (opener, _) in ROLE_MARKERS.items()
    )
    role = f"CASE {' '.join(role_cases)} ELSE {unescape('fields[1]')} END"
    turns = let(
        f"""transform(split(element_at(fields, -2), {quote(re.escape(SEPARATOR))}),
                      said -> struct({role} AS role, {unescape("said")} AS text))""",
        fields=f"split(message, {quote(_regex_alternation(_MESSAGE_DELIMITERS))})",
    )
    return f"flatten(transform(filter({messages}, (message, no) -> no > 0), message -> {turns}))"


def extract_masked_text(text: Sql, mask: Sql) -> Sql:
    """Extract the characters of ``text`` where ``mask`` is 1.

    The text is processed in chunks; only chunks with a mixed mask are split into characters.
    """

    def chunks(value: Sql, size: int) -> Sql:
        return f"regexp_extract_all({value}, '(?s).{{1,{size}}}', 0)"

    return f"""array_join(zip_with({chunks(text, 64)}, {chunks(mask, 64)}, (chunk, marks) -> CASE
        WHEN NOT contains(marks, '0') THEN chunk
        WHEN contains(marks, '1') THEN array_join(zip_with(
            {chunks("chunk", 1)}, {chunks("marks", 1)}, (x, mark) -> if(mark = '1', x, NULL)), '')
        END), '')"""


def escape(text: Sql) -> Sql:
    control_strings = [BEGIN, SEPARATOR, *_MESSAGE_DELIMITERS]
    first_char_pattern = "|".join(
        f"{re.escape(x[0])}(?={re.escape(x[1:])})" for x in control_strings
    )
    return f"regexp_replace({text}, {quote(f'{ESCAPE}|{first_char_pattern}')}, '$0{ESCAPE}')"


def unescape(text: Sql) -> Sql:
    return f"regexp_replace({text}, '(?s){ESCAPE}(.)', '$1')"


def audit_formatting(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format the conversations, parse them back, and checksum the recovered turns and loss text.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each role and text,
    each followed by a newline), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. Partial
    digests cannot be combined, so multi-part conversations shuffle their full text, while
    single-part conversations shuffle only their digests.
    """
    parsed = with_expensive_columns(
        _format_parts(turns, turns_per_part),
        turns=parse_turns(_balance_markers("text")),
        loss=unescape(extract_masked_text("text", "loss_mask")),
    ).selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, x -> concat(x.role, '\n', x.text, '\n')), '') AS turns",
        "loss",
        "length(text) AS formatted_chars",
        f"{_IS_SINGLE_PART} AS is_whole",
    )

    def digest(text: Sql) -> Sql:
        part_payload = f"struct(part, if(is_whole, sha2({text}, 256), {text}) AS x)"
        sorted_parts = f"sort_array(collect_list({part_payload}))"
        return f"if(is_whole, {sorted_parts}[0].x, sha2(array_join({sorted_parts}.x, ''), 256))"

    return aggregate_by(
        parsed,
        ["conv_id", "is_whole"],
        n_turns="sum(n_turns)",
        turns_sha256=digest("turns"),
        loss_chars="sum(length(loss))",
        loss_sha256=digest("loss"),
        formatted_chars="sum(formatted_chars)",
    ).drop("is_whole")


def _part_index(turns_per_part: int) -> Sql:
    return f"coalesce(bigint(turn) DIV {turns_per_part}, {_LAST_PART})"


def _render_template(
    marker: Callable[[Sql], Sql], content: Callable[[Sql], Sql]
) -> Sql:
    """Apply the chat template to ``messages``, rendering markers with ``marker`` and text with ``content``."""
    begin = f"if(role_before IS NULL, {quote(BEGIN)}, '')"
    continues_previous = "no = 0 AND message.role <=> role_before"
    continues_in_next = "no = size(messages) - 1 AND message.role <=> role_after"
    opener, closer = _get_role_markers("message.role")
    return f"""concat({marker(begin)}, array_join(transform(messages, (message, no) -> concat(
        {marker(f"if({continues_previous}, {quote(SEPARATOR)}, {opener})")},
        array_join(transform(message.texts, text -> {content("text")}), {marker(quote(SEPARATOR))}),
        {marker(f"if({continues_in_next}, '', {closer})")})), ''))"""


def _balance_markers(text: Sql) -> Sql:
    """Make a part parseable on its own by opening and closing messages that span its boundaries."""
    closers = [*(closer for _, closer in ROLE_MARKERS.values()), FALLBACK_MARKERS[-1]]
    is_closed = " OR ".join(f"endswith({text}, {quote(closer)})" for closer in closers)
    opener, _ = _get_role_markers("role_before")
    return f"""concat(
        if(role_before IS NULL, '', {quote(BEGIN)}),
        if(startswith({text}, {quote(SEPARATOR)}),
           concat({opener}, substr({text}, {len(SEPARATOR) + 1})), {text}),
        if({is_closed}, '', {quote(closers[-1])}))"""


def _get_role_markers(role: Sql) -> tuple[Sql, Sql]:
    """Return the opening and closing marker expressions for ``role``."""

    def select_marker(index: int, default: Sql) -> Sql:
        role_cases = (
            f"WHEN '{name}' THEN {quote(pair[index])}"
            for name, pair in ROLE_MARKERS.items()
        )
        return f"CASE {role} {' '.join(role_cases)} ELSE {default} END"

    role_prefix, role_suffix, closer = map(quote, FALLBACK_MARKERS)
    return select_marker(
        0, f"concat({role_prefix}, {escape(role)}, {role_suffix})"
    ), select_marker(1, closer)


def _regex_alternation(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))
