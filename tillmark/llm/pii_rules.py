"""Regex rules for detecting PII in standard formats, and validation checks for all detected values."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

# An anchor is a digit, "@" or a bracketed "at". Every rule match contains one.
ANCHOR_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_LOOSE_EMAIL_PATTERN = re.compile(
    r"(?i)\S+ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)

_DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
_DIGIT_NAME_PATTERN = rf"\b(?ai:{'|'.join(_DIGIT_NAMES)})\b"
_SPELLED_DIGIT_PATTERN = re.compile(rf"({_DIGIT_NAME_PATTERN})[ -]?")
_SPELLED_NUMBER_PATTERN = re.compile(
    rf"{_DIGIT_NAME_PATTERN}(?:(?i: dot |[ -]){_DIGIT_NAME_PATTERN})++"
)
_SPELLED_EMAIL_PATTERN = re.compile(
    r"(?i)(?<![\w.%+-])(?<! dot )[\w.%+-]++(?: dot [\w-]++)*+ at [\w-]++(?: dot [\w-]++)++"
)

# Prefilter: valid spelled-out values contain " dot " or nine digit names in a row. Arrow is much faster here than `re`.
SPELLED_HINT_PATTERN = rf"(?i) dot |(?:(?:{'|'.join(_DIGIT_NAMES)})[ -]){{8}}"

# The possessive quantifiers and lookbehind do not affect matches. They keep matching linear on long runs of digits.
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10


def is_valid(kind: str, value: str) -> bool:
    """Return whether `value` is plausible for `kind`, allowing varied spacing, punctuation and spelled-out forms."""
    if kind == "email":
        return bool(
            _LOOSE_EMAIL_PATTERN.fullmatch(value)
            or _SPELLED_EMAIL_PATTERN.fullmatch(value)
        )
    if _SPELLED_NUMBER_PATTERN.fullmatch(value):
        value = _SPELLED_DIGIT_PATTERN.sub(
            lambda match: str(_DIGIT_NAMES.index(match[1].lower())), value
        )
    numbers = re.findall("[0-9]+", value)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(
            len(number.lstrip("0")) <= 3 and int(number[-3:]) <= 255
            for number in numbers
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 9 <= len(digits) <= 15


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for the leftmost non-overlapping email addresses.

    Scanning backwards from each "@" takes linear time, unlike matching the whole address with one regex.
    """
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def find_rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Return sorted (start, kind index, end) tuples for all valid matches. Spans of different kinds may overlap."""
    spans = [
        (start, KINDS.index("email"), end) for start, end in _find_email_spans(text)
    ]
    for kind, pattern in _NUMBER_PATTERNS.items():
        matches = (
            match for match in pattern.finditer(text) if is_valid(kind, match[0])
        )
        spans += [(match.start(), KINDS.index(kind), match.end()) for match in matches]
    return sorted(spans)


def find_spelled_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, kind index, end) for each value spelled out in English. Numbers take the first valid kind."""
    for match in _SPELLED_EMAIL_PATTERN.finditer(text):
        yield match.start(), KINDS.index("email"), match.end()
    for match in _SPELLED_NUMBER_PATTERN.finditer(text):
        if valid_kinds := [
            kind for kind in _NUMBER_PATTERNS if is_valid(kind, match[0])
        ]:
            yield match.start(), KINDS.index(valid_kinds[0]), match.end()
