"""Regex patterns and validators for e-mail addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and do not overlap within a PII kind. Every search runs in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from cardsieve.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_KINDS))

# Every value that `is_plausible` accepts contains one of these. Literal alternation is faster than character classes.
TRIGGER_PATTERN = re.compile(
    "|".join(map(re.escape, [*string.digits, "@", "[at", "(at"]))
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PII_PATTERNS = {
    IP: re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])++"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_AT_SIGN_PATTERN = re.compile(r" ?(@|[\[(]at[\])])")
_LOOSE_EMAIL_PATTERN = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?[\w-]+ ?(?:\.|[\[(]dot[\])]) ?\w"
)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield unvalidated pattern matches, ordered by PII kind and then by position."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield EMAIL, start, domain.end()
        # A domain without a local part is not a match, but may still be the local part of the next address.
        cursor = domain.end() if start < domain.start() else domain.start()
    if any(digit in text for digit in string.digits):
        for kind, pattern in _NUMERIC_PII_PATTERNS.items():
            yield from ((kind, *match.span()) for match in pattern.finditer(text))


def find_validated_spans(text: str) -> list[Span]:
    """Return the matches that pass validation for their kind. Substrings of a rejected match are not retried."""
    matches = find_candidate_spans(text)
    return [
        (kind, start, end)
        for kind, start, end in matches
        if kind == EMAIL or is_plausible(kind, text[start:end])
    ]


def extend_to_local_part(text: str, span: Span) -> Span:
    """Extend an e-mail span that starts at its at sign to include the local part. Other spans are unchanged.

    A space before the sign is crossed only if one also follows it, which avoids capturing the word before a
    handle like `@kim.lee`.
    """
    kind, start, end = span
    at_sign = _AT_SIGN_PATTERN.match(text, start, end)
    if kind != EMAIL or not at_sign:
        return span
    is_space_padded = text.endswith(" ", 0, at_sign.start(1)) and text.startswith(
        " ", at_sign.end()
    )
    local_start = local_end = at_sign.start(1) - is_space_padded
    while local_start and text[local_start - 1] in _LOCAL_PART_CHARS:
        local_start -= 1
    return (kind, local_start, end) if local_start < local_end else span


def is_plausible(kind: int, value: str) -> bool:
    """Return whether a value is plausible for the given PII kind, regardless of its separators."""
    if kind == EMAIL:
        return _LOOSE_EMAIL_PATTERN.search(value) is not None
    parts = _DIGITS_PATTERN.findall(value)
    if kind == IP:
        return len(parts) == 4 and all(
            len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts
        )
    digits = "".join(parts)
    return (
        9 <= len(digits) <= 15
        if kind == PHONE
        else 13 <= len(digits) <= 19 and passes_luhn(digits)
    )


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0
