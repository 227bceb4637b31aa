"""Text analysis: tokenization for matching, and cleaning and word extraction for mining."""

from collections.abc import Collection

from wordweir.functions.sql import Sql, is_in, let, quote

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"

# Possessive quantifiers keep the regex engine from recursing, however long a token is.
_WORD_CHARS = r"[\p{L}\p{M}\p{N}_]++"
TOKEN_PATTERN = rf"{_WORD_CHARS}(?:[.'’]{_WORD_CHARS})*+"

# Removed before mining: URLs, including one trailing whitespace character, and punctuation.
_URL_PATTERN = rf"https*+://{_NOT_SPACE}*+{_SPACE}?"
_PUNCTUATION = r'["!.?;,]'


def tokenize(text: Sql) -> Sql:
    """Split ``text`` into lowercase tokens, preserving order and keeping stop words.

    A token is a run of letters, marks, numbers and underscores. Runs separated by a single dot or
    apostrophe form one token.
    """
    return f"regexp_extract_all(lower({text}), {quote(TOKEN_PATTERN)}, 0)"


def distinct_tokens(text: Sql) -> Sql:
    """Return the distinct tokens of ``text``."""
    return f"array_distinct({tokenize(text)})"


def remove_words(items: Sql, words: Collection[str]) -> Sql:
    """Remove ``words`` from an array, preserving the order and duplicates of the other elements."""
    return f"filter({items}, item -> NOT {is_in('item', words)})"


def token_positions(tokens: Sql) -> Sql:
    """Group a token sequence into an array of ``struct<token, positions>`` by sorting it."""
    return let(
        """transform(starts, (start, no) -> named_struct(
               'token', placed[start].token,
               'positions', slice(
                   placed, start + 1, coalesce(get(starts, no + 1), size(placed)) - start).pos))""",
        placed=f"sort_array(transform({tokens}, (token, pos) -> struct(token, pos)))",
        starts="""array_compact(transform(
            placed, (entry, no) -> if(get(placed, no - 1).token = entry.token, NULL, no)))""",
    )


def split_words(text: Sql) -> Sql:
    """Split ``text`` on Unicode whitespace, omitting empty strings."""
    return f"regexp_extract_all({text}, {quote(_NOT_SPACE + '++')}, 0)"


def is_blank(text: Sql) -> Sql:
    """Check whether ``text`` is empty or contains only whitespace."""
    return f"(NOT rlike({text}, {quote(_NOT_SPACE)}))"


def strip(text: Sql) -> Sql:
    """Remove leading and trailing Unicode whitespace."""
    content_pattern = f"(?s){_NOT_SPACE}(?:.*{_NOT_SPACE})?"
    return f"regexp_extract({text}, {quote(content_pattern)}, 0)"


def remove_urls(text: Sql) -> Sql:
    """Lowercase ``text`` and remove its URLs."""
    return f"regexp_replace(lower({text}), {quote(_URL_PATTERN)}, '')"


def clean_for_mining(text: Sql) -> Sql:
    """Lowercase ``text``, then remove URLs, surrounding whitespace and punctuation."""
    return f"regexp_replace({strip(remove_urls(text))}, {quote(_PUNCTUATION)}, '')"


def extract_mining_words(cleaned_text: Sql, stop_words: Collection[str]) -> Sql:
    """Split cleaned text into words. Stop words are removed before apostrophes, so "it's" is kept."""
    apostrophe = quote("'")
    filtered_words = remove_words(split_words(cleaned_text), stop_words)
    return f"transform({filtered_words}, word -> replace(word, {apostrophe}))"
