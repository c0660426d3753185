"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from boomerang.llm import arrays
from boomerang.llm.deobfuscation import NormalizedText
from boomerang.llm.frames import fields, text_udf, unpack_row, pack_row

# Restarting a search inside a long run of letters or digits would take quadratic time. To avoid this, emails are
# scanned outwards from the @, and IP addresses are matched only from the first digit of a run.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_LOCAL_CHARACTER = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TLD_SUFFIX = re.compile(r"\.[A-Za-z]{2,}$")
NEIGHBOURING_WORD = re.compile(r"| [^\W\d]+|[^\W\d]+ ")

SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("disguised", pa.bool_()),
        ]
    )
)
RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>, redacted_text string"

Ranges = Iterator[tuple[int, int]]


class Span(NamedTuple):
    """A PII match, as a half-open range of code points in the source text."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII `spans` found in each full text, and `redacted_text` with placeholders such as [EMAIL].

    Spans are ordered by kind as in `DETECTORS`, then by start. Spans of different kinds may overlap, in which case
    they share one placeholder. Requires no shuffle, and runs in time linear in the text length.

    Null and empty texts have no spans and are unchanged. Duplicate rows and duplicate or null ids are processed
    independently, and empty input returns an empty result. Output columns replace input columns of the same name.
    """
    redact_udf = text_udf(_detect_and_redact, RESULT_SCHEMA)
    return unpack_row(
        docs.select(pack_row(), "text"), fields(redact_udf(make_valid_utf8("text")))
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in the original text, plus any additional spans found after deobfuscation."""
    normalized = NormalizedText(text)
    spans = []
    for kind, detect in DETECTORS.items():
        plain_spans = [Span(kind, *bounds, False) for bounds in detect(text)]
        deobfuscated_spans = [
            Span(kind, *normalized.source_span(start, end), True)
            for start, end in (
                detect(normalized.text) if normalized.text != text else ()
            )
            if kind != "email" or TLD_SUFFIX.search(normalized.text, start, end)
        ]
        spans += sorted(
            plain_spans
            + [
                span
                for span in deobfuscated_spans
                if _is_new_span(span, plain_spans, text)
            ]
        )
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """Replace each group of overlapping spans with a single placeholder."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _is_new_span(span: Span, plain_spans: list[Span], text: str) -> bool:
    """Return whether a deobfuscated span adds coverage beyond the plain spans of the same kind.

    It must not end inside a plain span or just extend one by an adjacent word, as in "+1 202 555 0143 one of ours".
    """
    index = bisect_left(plain_spans, span.end, key=lambda other: other.start)
    previous = plain_spans[index - 1] if index else None
    if previous is None or previous.end <= span.start:
        return True
    extensions = text[span.start : previous.start], text[previous.end : span.end]
    return previous.end <= span.end and not all(
        map(NEIGHBOURING_WORD.fullmatch, extensions)
    )


def _find_emails(text: str) -> Ranges:
    previous_end = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > previous_end and EMAIL_LOCAL_CHARACTER.match(text, start - 1):
            start -= 1
        if start < domain.start():
            previous_end = domain.end()
            yield start, previous_end


def _find_ip_addresses(text: str) -> Ranges:
    for match in IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Ranges:
    for match in CARD.finditer(text):
        digits = [
            int(character) for character in reversed(match[0]) if character.isdigit()
        ]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 13 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield match.span()


def _find_phone_numbers(text: str) -> Ranges:
    return (
        match.span()
        for match in PHONE.finditer(text)
        if 9 <= sum(map(str.isdigit, match[0])) <= 15
    )


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def _detect_and_redact(texts: pa.Array) -> pa.Array:
    texts = texts.to_pylist()
    span_lists = [find_spans(text or "") for text in texts]
    redacted = [
        redact(text, spans) if spans else text for text, spans in zip(texts, span_lists)
    ]
    return arrays.as_structs(
        spans=pa.array(span_lists, SPAN_LIST_TYPE),
        redacted_text=pa.array(redacted, pa.string()),
    )
