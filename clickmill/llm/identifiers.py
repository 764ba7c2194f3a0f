"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class IdentifierPattern(NamedTuple):
    """A regex, a cheap prefilter (``sign``), and a normaliser (``plain_value``) that returns None if invalid."""

    pattern: re.Pattern[bytes]
    sign: str
    plain_value: Callable[[bytes], bytes | None]


def _extract_digits(found: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", found)


def _normalise_email(found: bytes) -> bytes | None:
    return found.lower() if b"@" in found else None


def _normalise_ip_address(found: bytes) -> bytes | None:
    octets = [octet.lstrip(b"0") or b"0" for octet in found.split(b".")]
    return (
        b".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(found: bytes) -> bytes | None:
    digits = _extract_digits(found)
    if not 14 <= len(digits) <= 19:
        return None
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits.decode()))
    )
    return (
        digits
        if sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
        else None
    )


def _normalise_phone(found: bytes) -> bytes | None:
    digits = _extract_digits(found)
    return b"+" + digits if 10 <= len(digits) <= 15 else None


# Two patterns avoid retrying at every character of a long run: the email pattern consumes runs with no
# address, and the IP pattern only matches from the start of a number. Valid matches are unaffected.
IDENTIFIER_PATTERNS = {
    "email": IdentifierPattern(
        re.compile(rb"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        "@",
        _normalise_email,
    ),
    "ip": IdentifierPattern(
        re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        r"[0-9]\.[0-9]",
        _normalise_ip_address,
    ),
    "card": IdentifierPattern(
        re.compile(rb"[0-9](?:[\x20-]?[0-9])++"), r"[0-9][ -]?[0-9]", _normalise_card
    ),
    "phone": IdentifierPattern(
        re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]"), r"\+[0-9]", _normalise_phone
    ),
}


def find(
    identifier: IdentifierPattern, data: bytes, start: int, end: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield leftmost non-overlapping matches with their normalised values. Invalid ones are skipped, not retried."""
    for match in identifier.pattern.finditer(data, start, end):
        if value := identifier.plain_value(match[0]):
            yield *match.span(), value
