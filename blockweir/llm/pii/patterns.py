"""Find definite and candidate PII spans by pattern matching. Every scan runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Base kinds are matched by strict patterns; candidate kinds must be confirmed by the model.
BASE_KINDS = ("email", "ip", "card", "phone")
CANDIDATE_KINDS = (
    "mailbox",
    "device",
    "account",
    "telephone",
    "identity",
    "birthdate",
    "secret",
)

_LOCAL_PART_CHARS = f"{string.ascii_letters}{string.digits}._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = re.compile(r"[0-9]+")
_NUMERIC_SEQUENCE = re.compile(r"[0-9][0-9 ()./-]{6,}")
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_MAILBOX = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]++(?: ?@ ?| at | ?[\[(]at[\])] ?)[\w-]++(?:{_DOT}[\w-]++)++(?!@)"
)
_MAILBOX_MARKERS = ("@", "[at]", "(at)", " dot ", "[dot]", "(dot)")
_HEX_ADDRESS = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
)
_LONG_TOKEN = re.compile(r"(?<![\w+-])[A-Za-z0-9_+-]{20,}+={0,2}")
_ASSIGNED_VALUE = re.compile(r"""[:=] ?["']?([^\s"':=]{6,})""")
_DATE_SHAPES = ([4, 2, 2], [2, 2, 4])
# Maximum digits in a card, account or phone number, which also bounds the number of digit groups.
_MAX_DIGITS = 19


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation.

    A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = list(_find_email_spans(text))
    for sequence in _NUMERIC_SEQUENCE.finditer(text):
        for match in _IP.finditer(text, *sequence.span()):
            if is_ip_address(match[0].split(".")):
                spans.append(Span("ip", *match.span()))
        for match in _CARD.finditer(text, *sequence.span()):
            if 12 <= len(
                digits := "".join(digit_groups(match[0]))
            ) <= 19 and passes_luhn(digits):
                spans.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(len, digit_groups(match[0]))) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that loosely match a PII format. They may overlap, and most may be false positives."""
    spans = []
    if any(marker in text for marker in _MAILBOX_MARKERS):
        spans += [Span("mailbox", *match.span()) for match in _MAILBOX.finditer(text)]
    if ":" in text:
        spans += [
            Span("device", *match.span()) for match in _HEX_ADDRESS.finditer(text)
        ]
    if ":" in text or "=" in text:
        spans += [
            Span("secret", *match.span(1)) for match in _ASSIGNED_VALUE.finditer(text)
        ]
    if any(digit in text for digit in string.digits):
        spans += [Span("account", *match.span()) for match in _IBAN.finditer(text)]
        spans += [
            Span("secret", *match.span())
            for match in _LONG_TOKEN.finditer(text)
            if _DIGITS.search(match[0])
        ]
        for sequence in _NUMERIC_SEQUENCE.finditer(text):
            spans += _find_number_spans(
                text,
                [match.span() for match in _DIGITS.finditer(text, *sequence.span())],
            )
    return list(dict.fromkeys(spans))


def digit_groups(text: str) -> list[str]:
    """Return the groups of consecutive ASCII digits in ``text``."""
    return _DIGITS.findall(text)


def is_ip_address(groups: list[str]) -> bool:
    """Check whether the groups form an IPv4 address: four numbers of at most 255."""
    return len(groups) == 4 and all(
        len(group.lstrip("0")) <= 3 and int(group[-3:]) <= 255 for group in groups
    )


def passes_luhn(digits: str) -> bool:
    """Check whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(text: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each ``@`` to avoid testing every word as a local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _find_number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield every sequence of adjacent digit groups whose total digit count is plausible for PII."""
    for first_group, (start, _) in enumerate(groups):
        group_sizes = []
        for group_start, end in groups[first_group : first_group + _MAX_DIGITS]:
            group_sizes.append(end - group_start)
            if sum(group_sizes) > _MAX_DIGITS or end - start - sum(
                group_sizes
            ) > 2 * len(group_sizes):
                break
            if sum(group_sizes) >= 7:
                has_prefix = (
                    text[start - 1 : start] == "("
                    and ")" in text[start:end]
                    or text[start - 1 : start] == "+"
                )
                yield Span(
                    _classify_number(text[start:end], group_sizes),
                    start - has_prefix,
                    end,
                )


def _classify_number(number: str, group_sizes: list[int]) -> str:
    if number.count(".") == 3 and max(group_sizes) <= 3:
        return "device"
    if group_sizes == [3, 2, 4]:
        return "identity"
    if group_sizes in _DATE_SHAPES:
        return "birthdate"
    return "account" if sum(group_sizes) >= 14 else "telephone"
