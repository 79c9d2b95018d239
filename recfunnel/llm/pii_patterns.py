"""Rule-based PII detection using regex patterns and validators."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class PiiSpan(NamedTuple):
    """A span of PII, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


# A text that does not match this prefilter cannot satisfy any rule in PII_RULES.
PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ipv4_address(found: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# To keep matching linear-time, the email pattern consumes runs with no "@" and the IP pattern never starts mid-number.
PII_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> Iterator[PiiSpan]:
    """Yield each rule's leftmost non-overlapping matches that pass validation, ordered by rule, then start."""
    for kind, (pattern, is_valid) in PII_RULES.items():
        if kind != "email" or "@" in text:
            yield from (
                PiiSpan(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
