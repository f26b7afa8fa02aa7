"""Detect candidate PII mentions in a text and extract their surrounding context.

All searches run in time linear in the text length, regardless of its content.
"""

import re
import string
from collections.abc import Iterator

from xxhash import xxh3_64_intdigest

MENTION_SCHEMA = "struct<start: bigint, end: bigint, kind: string, validated: boolean, instance: bigint, patterns: array<string>>"
Span = tuple[int, int]

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind prevents a failed match from being retried inside the same run of digits.
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_ANCHOR = re.compile(r"[0-9@]")
# Matches delimited groups of digits, or a single token containing a digit or "@".
_IDENTIFIER = re.compile(
    r"(?<![\w@.+/-])(?:\+?\(?[0-9]+(?:(?:[ ./-]|\) ?| ?\()[0-9]+)+(?![\w@])|(?=[\w.+/-]*[0-9@])[\w@+][\w@.+/-]*\w)"
)
_MIN_IDENTIFIER_LENGTH = 6
# A long value assigned to one of these names becomes a seed mention of kind "secret".
_SECRET_NAME = re.compile(
    r"(?:token|secret|password|key)[\"']? ?[=:] ?[\"']?\Z", re.IGNORECASE
)
_MIN_SECRET_LENGTH = 20

_CONTEXT_CHARACTERS = 64
_WORD_BEFORE = re.compile(r"\w+\W*")
_WORD_AFTER = re.compile(r"\W*\w+")
_NUMBERS = re.compile(r"\d+")


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning back from each "@". Equivalent to a left-to-right search, without backtracking."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP_ADDRESS.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15
    )


PII_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def hash_identifier(value: str) -> int:
    """Return a case-insensitive, signed 64-bit hash of an identifier."""
    return xxh3_64_intdigest(value.lower().encode()) - 2**63


def find_mentions(text: str) -> list[tuple]:
    """Return a `MENTION_SCHEMA` tuple for every validated PII match and every other candidate identifier.

    Each detector's matches are leftmost and non-overlapping. A match that fails validation is not retried
    with a shorter span.
    """
    if not _ANCHOR.search(text):
        return []
    mentions = [
        (*span, kind, True)
        for kind, detector in PII_DETECTORS.items()
        for span in detector(text)
    ]
    covered = bytearray(len(text))
    for start, end, _, _ in mentions:
        covered[start:end] = b"\1" * (end - start)
    for match in _IDENTIFIER.finditer(text):
        start, end = match.span()
        if end - start >= _MIN_IDENTIFIER_LENGTH and covered.find(1, start, end) < 0:
            secret_name = _SECRET_NAME.search(
                text, max(start - _CONTEXT_CHARACTERS, 0), start
            )
            mentions.append(
                (
                    start,
                    end,
                    (
                        "secret"
                        if secret_name and end - start >= _MIN_SECRET_LENGTH
                        else None
                    ),
                    False,
                )
            )
    return [
        (
            start,
            end,
            kind,
            validated,
            hash_identifier(text[start:end]),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind, validated in mentions
    ]


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return normalized context patterns with the mention replaced by the placeholder ``<>``.

    Patterns cover one word before, two before, one on each side, and two after, keeping the punctuation between.
    """
    words_before = _WORD_BEFORE.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    )
    words_after = _WORD_AFTER.findall(text[end : end + _CONTEXT_CHARACTERS])
    contexts = (
        "".join(
            [
                *words_before[len(words_before) - num_before :],
                "<>",
                *words_after[:num_after],
            ]
        )
        for num_before, num_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_before <= len(words_before) and num_after <= len(words_after)
    )
    return [
        " ".join(_NUMBERS.sub("0", context).lower().split()) for context in contexts
    ]
