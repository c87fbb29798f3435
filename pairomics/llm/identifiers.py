"""Identifier detection within a single text, covering known formats and heuristic candidates.

All searches take linear time, however long a run of digits or letters is.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# A long quoted hex string, the usual form of keys and access tokens in code and config files.
_HEX_KEY = re.compile(r"""["']([0-9A-Fa-f]{32,}+)(?=["'])""")

# An alphanumeric token with optional separators that contains a digit, an at sign or an underscore.
_IDENTIFIER = re.compile(
    r"(?<![\w.@/+-])(?=[A-Za-z./+-]*+[\d@_])@?\w++(?:(?:[.@/+-]|(?<=\d) (?=\d))\w++)*+",
    re.ASCII,
)

# Consecutive capitalized words. One is enough mid-sentence, but the start of a sentence needs two,
# since its first word is capitalized anyway.
_CAPITALS = "".join(filter(str.isupper, map(chr, range(0x2000))))
_NAME_END = rf"(?:['’][{_CAPITALS}])?[^\W\d_{_CAPITALS}][^\W\d_]*+(?![\w@])"
_NEXT_NAME = rf"(?:[ -][{_CAPITALS}]{_NAME_END})"
_IN_SENTENCE = r"(?<=[^\s.!?] .)|(?<=\(.)|(?<=(?:Mr|Ms|Dr)\. .)|(?<=Mrs\. .)"
_NAME = re.compile(
    rf"[{_CAPITALS}](?<![\w.@/+-].)"
    rf"(?:(?:{_IN_SENTENCE}){_NAME_END}|{_NAME_END}(?P<second>{_NEXT_NAME})){_NEXT_NAME}*+"
)


def emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each domain, never into the previous address."""
    reversed_text, last_end = text[::-1], 0
    for domain in _DOMAIN.finditer(text):
        mailbox = _MAILBOX.match(
            reversed_text, len(text) - domain.start(), len(text) - last_end
        )[0]
        if mailbox:
            last_end = domain.end()
            yield domain.start() - len(mailbox), last_end


def ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = [int(digit) for digit in _DIGIT.findall(match[0])]
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        if 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0:
            yield match.span()


def phone_numbers(text: str) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            yield match.span()


KNOWN_FORMATS = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}


def keys(text: str) -> Iterator[Span]:
    return (match.span(1) for match in _HEX_KEY.finditer(text))


def codes(text: str) -> Iterator[Span]:
    """Return the spans of possible account numbers, keys and handles, with no minimum length."""
    return (match.span() for match in _IDENTIFIER.finditer(text))


def names(text: str) -> Iterator[Span]:
    """Yield candidate name spans, both with and without a sentence's ambiguous first word."""
    for match in _NAME.finditer(text):
        yield match.span()
        if (match["second"] or "").startswith(" "):
            yield match.start("second") + 1, match.end()


def filter_non_overlapping(
    spans: Iterable[Span], existing_spans: Iterable[Span]
) -> list[Span]:
    """Return the spans that do not overlap any of ``existing_spans``."""
    existing_spans = sorted(existing_spans)
    max_ends = list(accumulate((end for _, end in existing_spans), max, initial=0))
    return [
        (start, end)
        for start, end in spans
        if max_ends[bisect_left(existing_spans, (end,))] <= start
    ]
