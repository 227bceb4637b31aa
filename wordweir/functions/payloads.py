"""Parsing and serialization of the JSON messages published to the topics."""

from wordweir.functions.sql import Sql, quote

# The wire format of a query. IDs are hashes of these exact bytes, so whitespace matters.
QUERY_TYPE = "terms-query"
_QUERY_FORMAT = '{"type": "terms-query", "terms": ["%s"], "minimum-match": %d}'

# Control characters that have a two-character JSON escape sequence.
_SHORT_ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def message_id(payload: Sql) -> Sql:
    """Return the content-based ID of a query or document: the hex MD5 of its raw payload."""
    return f"md5({payload})"


def parse_message(payload: Sql) -> Sql:
    """Parse a payload for ``is_json_object`` and the field accessors; null if it is malformed.

    Spark's parser ignores anything after the first JSON value. The payload is therefore parsed as
    ``[payload, hash]``: the second element is its hash only if it has no trailing content.
    """
    return f"try_parse_json('[' || {payload} || ',' || xxhash64({payload}) || ']')"


def is_json_object(message: Sql, payload: Sql) -> Sql:
    """Check whether ``payload``, parsed as ``message``, is exactly one JSON object. Never null."""
    return rf"""(try_variant_get({message}, '$[1]', 'string') <=> string(xxhash64({payload}))
                 AND rlike({payload}, r'^[ \t\r\n]*+\{{'))"""


def get_json_field(message: Sql, name: str, sql_type: str = "variant") -> Sql:
    """Return a top-level field cast to ``sql_type``, or null if it is missing or can't be cast."""
    return f"""try_variant_get({message}, '$[0]["{name}"]', '{sql_type}')"""


def get_json_field_type(message: Sql, name: str) -> Sql:
    """Return the SQL type of a top-level field, such as ``STRING``; ``VOID`` if null or missing."""
    return f"coalesce(schema_of_variant({get_json_field(message, name)}), 'VOID')"


def get_json_string_field(message: Sql, name: str) -> Sql:
    """Return a top-level field if it is a JSON string, or null for numbers and other types."""
    return f"if({get_json_field_type(message, name)} = 'STRING', {get_json_field(message, name, 'string')}, NULL)"


def build_query_payload(terms: Sql) -> Sql:
    """Build the JSON payload that registers a query requiring all of ``terms``."""
    escaped_terms = f"""array_join(transform({terms}, term -> {escape_json_ascii("term")}), '", "')"""
    return f"format_string({quote(_QUERY_FORMAT)}, {escaped_terms}, size({terms}))"


def escape_json_ascii(text: Sql) -> Sql:
    """Escape ``text`` as a JSON string in printable ASCII, without the enclosing quotes."""
    quotes_escaped = rf"""regexp_replace({text}, r'["\\]', r'\\$0')"""
    short_escape_cases = " ".join(
        f"WHEN ascii(piece) = {ord(c)} THEN r'{e}'" for c, e in _SHORT_ESCAPES.items()
    )
    fully_escaped = rf"""array_join(transform(
        regexp_extract_all({quotes_escaped}, '[ -~]++|[^ -~]', 0),
        piece -> CASE WHEN rlike(piece, '^[ -~]') THEN piece {short_escape_cases}
                 ELSE regexp_replace(lower(hex(encode(piece, 'UTF-16BE'))), '....', r'\\u$0') END
    ), '')"""
    return f"if(rlike({text}, '[^ -~]'), {fully_escaped}, {quotes_escaped})"
