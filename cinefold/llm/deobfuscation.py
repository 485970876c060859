"""Transducers that reverse common obfuscations of identifiers and track each character's source offset."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
HOMOGLYPHS = str.maketrans(
    "аеіјорсѕухАВЕКМНОРСТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。",
    "aeijopcsyxABEKMHOPCTX" "aikvopuABEZHIKMNOPTYX" "------.",
)
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
REPEAT_COUNTS = {"": 1, "double ": 2, "triple ": 3}

_DIGIT_NAME = "|".join(DIGIT_NAMES)
_SPELLED_DIGIT = rf"(double |triple |)({_DIGIT_NAME})(?u:\b)"
_NAMED_REFERENCE = "&(?:commat|period|plus);"
_BRACKETED_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?"
_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |_dot_|-dot-)"

# RE2 prefilter that matches any text that contains a digit or an at sign, or could contain one after deobfuscation.
PREFILTER_PATTERN = rf"(?i)[0-9@]|[^\x00-\x7F\xC0-\xFF]|\b(?:{_DIGIT_NAME}|dot)\b|_dot_|[\[({{<] ?(?:at|\.)|{_NAMED_REFERENCE}"


class Transducer(NamedTuple):
    """A rewrite rule that replaces every match of ``pattern`` with ``output(match)``."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]


def _normalise_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character).translate(HOMOGLYPHS)
    return normalised if normalised.isascii() else character


_FLAGS = re.IGNORECASE | re.ASCII
TRANSDUCERS = (
    Transducer(
        re.compile(
            rf"&#[0-9]{{1,7}};|&#[xX][0-9a-fA-F]{{1,6}};|{_NAMED_REFERENCE}|%(?:40|2[BbEe])"
        ),
        lambda match: html.unescape(unquote(match[0])),
    ),
    Transducer(re.compile(r"[^\x00-\x7F\xC0-\xFF]"), _normalise_character),
    # Only replace "plus" before spelled-out digits; before numerals it is an ordinary word.
    Transducer(
        re.compile(rf"(?u:\b)plus (?={_SPELLED_DIGIT})", _FLAGS), lambda match: "+"
    ),
    Transducer(
        re.compile(rf"(?u:\b){_SPELLED_DIGIT}(?:[ -](?={_SPELLED_DIGIT}))?", _FLAGS),
        lambda match: str(DIGIT_NAMES.index(match[2].lower()))
        * REPEAT_COUNTS[match[1].lower()],
    ),
    # A bare "at" is an ordinary word unless followed by a hostname label (up to 63 characters) and an obfuscated dot.
    Transducer(
        re.compile(
            rf"{_BRACKETED_AT}| @ |(?: at |_at_|-at-)(?=[a-z0-9-]{{1,63}}{_DOT}[a-z])",
            _FLAGS,
        ),
        lambda match: "@",
    ),
    Transducer(re.compile(_DOT, _FLAGS), lambda match: "."),
)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


class NormalisedText:
    """The result of applying all transducers to ``text``, with an offset mapping back to the source."""

    def __init__(self, text: str):
        self._passes: list[list[_Edit]] = []
        for pattern, output in TRANSDUCERS:
            parts, edits = [], [_Edit(0, 0, 0, 0)]
            for match in pattern.finditer(text):
                if (replacement := output(match)) != match[0]:
                    unchanged = text[edits[-1].source_end : match.start()]
                    start = edits[-1].end + len(unchanged)
                    parts += unchanged, replacement
                    edits.append(_Edit(start, start + len(replacement), *match.span()))
            if parts:
                text = "".join(parts) + text[edits[-1].source_end :]
                self._passes.append(edits)
        self.text = text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to its source span."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end
