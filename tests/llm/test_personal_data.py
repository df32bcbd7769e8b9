"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from navlake.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
    detect_spans,
)
from navlake.llm.queries import personal_data_report
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sample_rows

FRAGMENTS = [
    *"@.-+ ()a1é",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+49301",
]


def passes_luhn(digits):
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda span, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span, _: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 13 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from([*FRAGMENTS, " example "]), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in detect_spans(text) if span[0] in BASE_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pay GB82 WEST 1234 5698 7654 32 now", [("iban", 0.9)]),
        ("pay GB83 WEST 1234 5698 7654 32 now", []),
        ("4111-1111-1111-1111", [("card", 0.8)]),
        ("my Visa is 4111-1111-1111-1111", [("card", 1.0)]),
        ("order 4111-1111-1111-1111", [("card", 0.6)]),
        ("4111-1111-1111-1112", []),
        ("SSN 219-09-9999", [("ssn", 0.8)]),
        ("serial 219-09-9999", []),
        ("SSN 000-09-9999", []),
        ("routing 123456780", [("routing", 0.6)]),
        ("just 123456780", []),
        ("call (202) 555-0142", [("local_phone", 0.8)]),
        ("+1 (202) 555-0142", [("phone", 0.7)]),
        ("from 2001:db8::8a2e:370:7334", [("ipv6", 0.6)]),
        (f"token = {'0123456789abcdef' * 2}", [("secret", 0.6)]),
        (f"token = {'0a' * 16}", []),
        (f"example token = {'0123456789abcdef' * 2}", []),
        (
            f"ann@example.com token = {'0123456789abcdef' * 2}",
            [("email", 0.9), ("secret", 0.6)],
        ),
    ],
)
def test_validates_matches_and_adjusts_scores_by_context(text, expected):
    assert [(kind, score) for kind, _, _, score in detect_spans(text)] == expected


def test_detects_and_masks_pii_in_edge_case_rows(spark):
    adversarial_text = (
        f"{'a' * 300_000} {'1' * 300_000}.1.1.1 {'a@' * 100_000} {'+1 ' * 100_000}"
    )
    cases = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        ("😀 ann@mail.test, 10.0.0.1", "😀 <email>, <ip>"),
        ("root@10.0.0.1!", "<email>!"),
        (f"{adversarial_text}, bob@mail.test", f"{adversarial_text}, <email>"),
    ]
    rows = [(i or None, text) for i, (text, _) in enumerate(cases)] * 2
    docs = documents(spark, rows)
    masked_df = mask_personal_data(find_personal_data(docs))
    assert masked_df.columns == docs.columns
    masked_rows = masked_df.collect()
    assert len(masked_rows) == len(rows)
    assert all(row.text == cases[row.doc_id or 0][1] for row in masked_rows)
    spans = next(row.spans for row in masked_rows if row.doc_id == len(EDGE_CASE_TEXTS))
    assert [span[:3] for span in spans] == [("email", 2, 15), ("ip", 17, 25)]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_counts_and_hashes_base_spans(spark, sample_dir):
    report = {
        row.doc_id: row for row in personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows(sample_dir):
        spans, row = reference_spans(text), report[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
