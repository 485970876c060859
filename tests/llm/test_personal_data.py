"""Test PII detection against reference regexes and obfuscated examples. All identifiers are synthetic."""

import hashlib
import re
import time
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm import queries
from cinefold.llm.deobfuscation import PREFILTER_PATTERN
from cinefold.llm.personal_data import PII_TYPES, mask_personal_data, find_pii_spans
from tests.llm.corpus import documents, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- ()0７о\u200b🎬",
    " at ",
    " dot ",
    *"a@b.c 1.2. 256 0000 4111 +1 [at] (.) six".split(),
]
FRAGMENTS += [
    "plus ",
    "double ",
    *"_at_ _dot_ -at- -dot- %40 &#64; &#1; &#x200b; &commat; &period;".split(),
]


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn = sum(
        sum(map(int, str(digit * (1 + pos % 2))))
        for pos, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_pii_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_reference_patterns(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in PII_TYPES),
            digest,
        ] += 1
    assert (
        Counter(
            tuple(row[:6])
            for row in queries.personal_data_report(spark, corpus_dir).collect()
        )
        == expected
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_unobfuscated_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ada at example dot org"),
        ("email", "ada DOT camp [at] mail (dot) example (.) org"),
        ("email", "аdа＠exаmple．οrg"),
        ("email", "ﬁona\u200b@\u200bexample.org"),
        ("email", "ada_at_example_dot_org"),
        ("email", "ada-at-mail-host-dot-org"),
        ("email", "&#97;da&#x40;example&period;org"),
        ("email", "ada%40example.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four one-one one 1111 １１１１ ١١١١"),
        ("phone", "+one five five five zero one zero zero nine nine"),
        ("phone", "Plus one triple five zero one double zero double nine"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    text = f"🎬 ﬂ\u200b two (at) seven: {disguise}; three"
    (span,) = find_pii_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        *(
            "Meet at noon. One or two",
            "Look at example.org",
            "1.2.3.256, 4111111111111112",
        ),
        *(
            "A stay-at-home.Then a polka-dot-tie",
            "100 plus 123 456 789, 40% &#38; double one",
        ),
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a.", "+1 ", "( ", " at a", "-at-", "&#1", "double "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 50_000 + " @")
    assert time.process_time() - start_time < 5


def test_masking_replaces_only_pii(spark):
    expected_by_text = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "é ada dot camp@example.org, 192.0.2.1.": "é [EMAIL], [IP].",
        "+4111 1111 1117 or ada(at)example.org": "[PHONE] or [EMAIL]",
    }
    input_df = documents(spark, enumerate(expected_by_text))
    masked_df = mask_personal_data(input_df)
    assert masked_df.columns == input_df.columns
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == list(
        expected_by_text.values()
    )
