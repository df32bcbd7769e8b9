"""Detect and mask personal data (PII).

A pattern matches a candidate span, a validator such as a checksum confirms it, and the surrounding
context words raise or lower its score. Every search runs in time linear in the text length.
"""

import ipaddress
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

# Context words that suggest a number or an address is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy version release order invoice isbn serial sku".split()
)

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of PII. `score` is a valid span's score before context adjustments."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    hints: str
    needs_digit: bool = True


def make_regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Return a function that yields the spans of the leftmost non-overlapping regex matches."""
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (match.span() for match in compiled.finditer(text))


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first because a naive regex is quadratic in word length."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        domain_start, end = domain.span()
        start = min_start + len(text[min_start:domain_start].rstrip(_MAILBOX_CHARS))
        if start < domain_start:
            yield start, end
        min_start = end if start < domain_start else domain_start


def is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(span: str) -> bool:
    """Return whether the span has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(span)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def is_iban(span: str) -> bool:
    """Apply the ISO 13616 mod-97 check: move the first four characters to the end, map A-Z to 10-35."""
    iban = span.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_routing_number(span: str) -> bool:
    """Validate the 3-7-1 checksum of a US bank (ABA) routing number."""
    checksum = sum(
        weight * digit for weight, digit in zip((3, 7, 1) * 3, _extract_digits(span))
    )
    return checksum > 0 and checksum % 10 == 0


def is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


def is_random(span: str) -> bool:
    """Require at least 3 bits of entropy per character, which rejects placeholders such as all zeros."""
    probabilities = [count / len(span) for count in Counter(span).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= 3


def _extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(span)]


_HOST_HINTS = "ip host address server client login"
_PHONE_HINTS = "phone tel call mobile fax telefon téléphone teléfono"
_SECRET_HINTS = "token key secret password"

DETECTORS = (
    Detector(
        "email", email_spans, bool, 0.9, "email mail contact write", needs_digit=False
    ),
    Detector(
        "ip",
        make_regex_matcher(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"),
        is_ipv4,
        0.7,
        _HOST_HINTS,
    ),
    Detector(
        "card",
        make_regex_matcher(r"\d(?:[ -]?\d)++"),
        is_card,
        0.8,
        "card credit debit visa payment",
    ),
    Detector(
        "phone", make_regex_matcher(r"\+\d[ ().\d-]+\d"), is_phone, 0.7, _PHONE_HINTS
    ),
    Detector(
        "iban",
        make_regex_matcher(
            r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
        ),
        is_iban,
        0.9,
        "iban account bank transfer konto compte cuenta",
    ),
    Detector(
        "ssn",
        make_regex_matcher(r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])"),
        is_ssn,
        0.5,
        "ssn social",
    ),
    Detector(
        "local_phone",
        make_regex_matcher(
            r"[(\d](?<![\w+.-].)(?:(?<=\()\d{3}\) ?|\d\d[.-])\d{3}[.-]\d{4}(?![\w-])"
        ),
        is_phone,
        0.5,
        _PHONE_HINTS,
    ),
    Detector(
        "routing",
        make_regex_matcher(r"\d(?<!\w.)\d{8}\b"),
        is_routing_number,
        0.3,
        "routing aba bank",
    ),
    Detector(
        "ipv6",
        make_regex_matcher(
            r"[23](?<![\w:].)[\da-fA-F]{3}(?::[\da-fA-F]{0,4}){2,7}(?![\w:])"
        ),
        is_ipv6,
        0.6,
        _HOST_HINTS,
    ),
    Detector(
        "secret",
        make_regex_matcher(r"\b[\da-fA-F]{32,}+\b"),
        is_random,
        0.3,
        _SECRET_HINTS,
    ),
)


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Add a `spans` column of detections (`kind`, `start`, `end`, `score`), ordered by detector and start.

    Offsets are zero-based code point positions, and `end` is exclusive. At the default `min_score`,
    every valid span of the `BASE_KINDS` is reported, even if it overlaps another. A span of any
    other kind is dropped if earlier spans fully cover it. Rows are processed independently with no
    shuffle, so duplicate rows give duplicate results. A null or empty text has no spans. Other
    columns are preserved, and an existing `spans` column is overwritten.
    """
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    @arrow_udf(SPANS_SCHEMA)
    def detect_batch(texts: pa.Array) -> pa.Array:
        detections = [
            list(detect_spans(text.as_py(), detectors, min_score)) for text in texts
        ]
        return pa.array(detections, spans_type)

    return docs.withColumn("spans", detect_batch(expr("coalesce(text, '')")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the `spans` of each `text` with `<kind>`. Overlapping spans are merged into one mask."""

    @arrow_udf("string")
    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", mask_batch("text", "spans"))


def detect_spans(
    text: str, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> Iterator[tuple[str, int, int, float]]:
    """Yield the detections in a single text, as described in `find_personal_data`."""
    has_digit = any(digit in text for digit in string.digits)
    covered = bytearray(len(text))
    for detector in detectors:
        for start, end in (
            detector.propose(text) if has_digit or not detector.needs_digit else ()
        ):
            is_eligible = detector.kind in BASE_KINDS or 0 in covered[start:end]
            if is_eligible and detector.confirm(text[start:end]):
                score = _score_span(
                    detector, _extract_context_words(text, covered, start, end)
                )
                if score >= min_score:
                    covered[start:end] = b"\1" * (end - start)
                    yield detector.kind, start, end, score


def _extract_context_words(
    text: str, covered: bytearray, start: int, end: int
) -> set[str]:
    """Return the words around a span, excluding those in earlier detections such as email domains."""
    windows = range(start)[-CONTEXT_CHARS:], range(end, len(text))[:CONTEXT_CHARS]
    context = " ".join(
        "".join(" " if covered[i] else text[i] for i in window) for window in windows
    )
    return set(_LETTERS.findall(context.lower()))


def _score_span(detector: Detector, context_words: set[str]) -> float:
    boost = CONTEXT_BOOST * bool(context_words.intersection(detector.hints.split()))
    return round(
        min(
            1.0,
            detector.score
            + boost
            - CONTEXT_PENALTY * bool(context_words & NEGATIVE_CONTEXT_WORDS),
        ),
        6,
    )


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
