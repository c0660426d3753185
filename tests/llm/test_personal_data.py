"""Test PII detection and redaction. All addresses and numbers are synthetic or reserved for examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boomerang.llm import jobs
from boomerang.llm.personal_data import find_personal_data, find_spans, redact
from boomerang.llm.tables import SCHEMAS
from boomerang.sources.schemas import to_ddl
from tests.llm.support import checked_rows, documents, make_edge_case_rows
from tests.support import read_sample_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- a1é",
    "b@c.de",
    "1.2",
    "256",
    "0000",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    " at ",
    " dot ",
    "one",
]
OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(AT)example{.}org"),
    ("email", "ann dot lee at mail dot example dot org"),
    ("email", "ann @ example.org"),
    ("email", "аnn＠еxample．org"),
    ("email", "a\u200bnn\u200b\u200b@exam\xadple.org"),
    ("email", "&#97;nn&commat;example&#x2e;org"),
    ("email", "ann_at_example_dot_org"),
    ("email", "ann-dot-lee-at-mail-dot-example-dot-org"),
    ("email", "ann-AT-example.org"),
    ("email", "ann%40example%2Eorg"),
    ("email", "ann  [at]  example  ( dot )  org"),
    ("ip", "l92.0.2.lO7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "192[.]0[.]2[.]7"),
    ("card", "Four one one one 1111 1111 1 1 1 ONE"),
    ("card", "٤" + "\U0001d7cf" * 15),
    ("phone", "plus one two-zero-two five five five 0143"),
    ("phone", "plus one two oh two triple five oh one double four"),
    ("phone", "+1 2O2 555 Ol43"),
    ("phone", "plus eins zwei null zwei fünf fünf fünf null eins vier drei"),
    ("phone", "+1 deux zéro deux cinq cinq cinq 0143"),
    ("card", "cuatro uno uno uno 1111 1111 1111"),
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2))))
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_plain_pii_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguise):
    text = f"🙂 one [dot] zero\u200b width: {disguise}, and more"
    [span] = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )
    assert redact(text, [span]) == text.replace(disguise, f"[{kind.upper()}]")


@pytest.mark.parametrize(
    "text",
    [
        "Meet at noon. Look at example.org for one dot",
        "we are at ann.lee@example.org",
        "host AT 192.0.2.7",
        "Look at the dot product, or aim at a dot in the middle",
        "She laughed at polka dot dresses",
        "Appelez le +1 202 555 0143 un jour, lol",
        "Call +1 202 555 0143 one of ours",
        "The stay-at-home dad opened created_at_utc.py and a polka-dot-dress",
    ],
)
def test_ordinary_words_are_not_flagged_as_obfuscated_pii(text):
    assert not any(span.disguised for span in find_spans(text))


def test_partially_obfuscated_email_keeps_plain_span_and_is_redacted_once():
    text = "ann [dot] lee@example.org!"
    assert [span[1:] for span in find_spans(text)] == [(0, 25, True), (10, 25, False)]
    assert redact(text, find_spans(text)) == "[EMAIL]!"


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1 ",
        "0.",
        "+1(",
        "@a",
        "x at ",
        "one ",
        "x at y dot ",
        "l",
        "double ",
        "&#1",
        "-at-x-dot-",
        "  [",
    ],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 10


def test_preserves_edge_case_rows_and_overwrites_output_columns(spark):
    rows = [*make_edge_case_rows(), (1, "é ann@example.org")]
    result_df = find_personal_data(documents(spark, rows).selectExpr("*", "1 AS spans"))
    for row in checked_rows(result_df, rows):
        expected = ("é [EMAIL]", 1) if row["doc_id"] == 1 else (row["text"], 0)
        assert (row["redacted_text"], len(row["spans"])) == expected


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    expected = {
        row["doc_id"]: reference_spans(row["text"])
        for row in read_sample_rows("documents")
    }
    for row in jobs.personal_data(spark, sample_dir).collect():
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in expected[row.doc_id]
        )
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            serialized_spans.count(kind) for kind in PATTERNS
        ]


def test_job_reports_source_spans_for_obfuscated_and_plain_pii(spark, tmp_path):
    rows = [
        (doc_id, f"é {obfuscated}, or 192.0.2.9", None, None, 0)
        for doc_id, (_, obfuscated) in enumerate(OBFUSCATED_PII)
    ]
    spark.createDataFrame(rows, to_ddl(SCHEMAS["documents"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row, (kind, obfuscated) in zip(
        sorted(jobs.personal_data(spark, tmp_path).collect()),
        OBFUSCATED_PII,
        strict=True,
    ):
        end = 2 + len(obfuscated)
        assert set(row.spans.split(",")) == {
            f"{kind}:2:{end}",
            f"ip:{end + 5}:{end + 14}",
        } and row[1:5] == (0, 1, 0, 0)
