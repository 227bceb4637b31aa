"""Rule-based PII detection using strict regular expressions and checksum validation."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of text in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind; invalid matches are not retried."""
    for kind, (required_substring, pattern, is_valid) in _RULES.items():
        if required_substring in text:
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_email(text: str) -> bool:
    return "@" in text


def _is_ip(text: str) -> bool:
    return "." in text and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return 12 <= len(_extract_digits(text)) <= 19 and passes_luhn(_extract_digits(text))


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Maps each kind to (required substring, pattern, validator). The email and IP patterns also consume
# a leading part on its own, because retrying from each of its suffixes would take quadratic time.
_RULES: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+)?"),
        _is_email,
    ),
    "ip": (".", re.compile(r"[0-9]++((\.[0-9]++){3})?"), _is_ip),
    "card": ("", re.compile(r"[0-9]([ -]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
RULE_KINDS = tuple(_RULES)
