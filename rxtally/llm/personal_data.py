"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text, and again after transducers have normalised homoglyphs, spelled-out digits and
"at"/"dot" substitutions. Matches from the second pass are mapped back to character offsets in the original text.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rxtally.llm.batches import ID_COLUMNS, annotate, carrying_any_names
from rxtally.llm.transducers import Transducer, deobfuscation, source_span

PII_TYPES = ("email", "ip", "card", "phone")
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII match at code points `[start, end)`. `disguised` is true if it was only found after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


@carrying_any_names
def find_personal_data(docs: DataFrame, carry: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Add a `spans` column of PII matches, sorted in `PII_TYPES` order, then by position. Null or empty text has none.

    An IP address has four octets of at most 255, a card number has 16 to 19 digits that pass the Luhn check, and a
    phone number has a plus sign and 8 to 15 digits. Matching is leftmost-longest per type, and a match that fails
    validation is discarded entirely. Spans of different types may overlap. Runtime is linear in the text length.
    """
    transducers = deobfuscation()

    def detect_batch(texts):
        return [
            [find_spans(text.decode(errors="replace"), transducers) for text in texts]
        ]

    return annotate(docs, detect_batch, _SPANS_SCHEMA, carry)


@carrying_any_names
def redact_personal_data(
    docs: DataFrame, carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return `spans` and the `text` with each span replaced by a tag such as `<EMAIL>`. Null text becomes empty.

    Overlapping spans are merged and use the tag of the first span.
    """
    transducers = deobfuscation()

    def redact_batch(texts):
        decoded_texts = [text.decode(errors="replace") for text in texts]
        spans = [find_spans(decoded, transducers) for decoded in decoded_texts]
        return [list(map(_redact, decoded_texts, spans)), spans]

    return annotate(docs, redact_batch, f"text string, {_SPANS_SCHEMA}", carry)


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the PII spans in the original text, plus any others found after applying the transducers."""
    spans = [Span(*match, False) for match in _find_identifiers(text)]
    deobfuscated, edit_history = text, []
    for transducer in transducers:
        deobfuscated, edits = transducer.apply(deobfuscated)
        edit_history.append(edits)
    if deobfuscated == text:
        return spans
    coverage_masks = {pii_type: bytearray(len(text)) for pii_type in PII_TYPES}
    for pii_type, start, end, _ in spans:
        coverage_masks[pii_type][start:end] = b"\1" * (end - start)
    for pii_type, start, end in _find_identifiers(deobfuscated):
        for edits in reversed(edit_history):
            start, end = source_span(edits, start, end)
        # An email address may be only partly obfuscated, whereas a number validated in the first pass is complete.
        is_duplicate = all if pii_type == "email" else any
        if not is_duplicate(coverage_masks[pii_type][start:end]):
            spans.append(Span(pii_type, start, end, True))
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _find_emails(text))
    if _DIGIT_PATTERN.search(text):
        for pii_type, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            yield from (
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part; trying every start is quadratic on long words."""
    lower_bound = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            lower_bound = domain.end()
        else:
            lower_bound = domain.start()


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(number))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= len(_DIGIT_PATTERN.findall(number)) <= 15


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
