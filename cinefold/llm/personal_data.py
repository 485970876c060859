"""Detect and mask PII: e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the raw text, and again after :mod:`cinefold.llm.deobfuscation` has normalised it. Spans from the
second pass are mapped back to source offsets and added; they never replace a span from the first pass. Rows are
processed independently, so there is no shuffle. A vectorised prefilter skips texts that cannot contain PII.

Null and empty texts have no spans and are left unchanged. Texts of any length are scanned in full, in linear time.
Spans with the same start are ordered by kind. Duplicate rows and rows with a null id get no special handling.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cinefold.llm.deobfuscation import PREFILTER_PATTERN, NormalisedText


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Pattern and validator per PII type. The lookbehinds do not affect the matches; they avoid rescanning a failed run.
DETECTORS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda candidate: True,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda candidate: 9 <= len(_extract_digits(candidate)) <= 15,
    ),
}
PII_TYPES = tuple(DETECTORS)
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by start, then kind, then end."""
    raw_spans = set(_detect(text))
    spans = set(raw_spans)
    if (normalised := NormalisedText(text)).text != text:
        spans.update(
            (kind, *normalised.source_span(start, end))
            for kind, start, end in _detect(normalised.text)
        )
    sorted_spans = sorted(
        spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2])
    )
    return [Span(*span, disguised=span not in raw_spans) for span in sorted_spans]


def _mask_pii(text: str) -> str:
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)


def pii_spans(text: Column | str) -> Column:
    """Return the text's PII spans as an array of ``(kind, start, end, disguised)``, ordered as in :func:`find_pii_spans`."""

    def find_spans(texts: pa.Array) -> pa.Array:
        candidate_mask = _may_contain_pii(texts).to_pylist()
        return pa.array(
            [
                find_pii_spans(value.as_py()) if flagged else []
                for value, flagged in zip(texts, candidate_mask)
            ],
            SPANS_TYPE,
        )

    return F.arrow_udf(find_spans, from_arrow_type(SPANS_TYPE))(text)


def masked_text(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one placeholder."""

    def mask(texts: pa.Array) -> pa.Array:
        candidate_mask = _may_contain_pii(texts)
        masked = pa.array(
            [_mask_pii(text.as_py()) for text in texts.filter(candidate_mask)],
            texts.type,
        )
        return pc.replace_with_mask(texts, candidate_mask, masked)

    return F.arrow_udf(mask, "string")(text)


def find_personal_data(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id and its :func:`pii_spans` as ``spans``. Only the id and text columns are read."""
    return documents.select(
        id_column, pii_spans(F.col(text_column).cast("string")).alias("spans")
    )


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Apply :func:`masked_text` to the text column, preserving all rows and other columns."""
    return documents.withColumn(
        text_column, masked_text(F.col(text_column).cast("string"))
    )
