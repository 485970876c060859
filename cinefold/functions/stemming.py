"""Stemmers for individual lowercase words.

English follows M. F. Porter, "An algorithm for suffix stripping" (1980), with its later ``bli`` and ``logi``
rules. Russian follows the published Snowball algorithm. The suffix lists come from these two specifications.
"""

import re
from collections.abc import Container

MAX_SUFFIX_LENGTH = 7

# Suffix-to-replacement mappings for Porter steps 2, 3 and 4.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _build_suffix_pattern(suffixes: str, after_a: str = "") -> str:
    """Build a regex for a class of Russian suffixes. Those in ``after_a`` match only after а or я."""
    return (
        "(?:"
        + "|".join(
            [*suffixes.split(), *(f"(?<=[ая]){suffix}" for suffix in after_a.split())]
        )
        + ")"
    )


# Russian suffixes by grammatical class.
GERUND = _build_suffix_pattern("ив ивши ившись ыв ывши ывшись", after_a="в вши вшись")
REFLEXIVE = _build_suffix_pattern("ся сь")
ADJECTIVE = _build_suffix_pattern(
    "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
)
PARTICIPLE = _build_suffix_pattern("ивш ывш ующ", after_a="ем нн вш ющ щ")
VERB = _build_suffix_pattern(
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю",
    after_a="ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
)
NOUN = _build_suffix_pattern(
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
)
DERIVATIONAL = _build_suffix_pattern("ост ость")
SUPERLATIVE = _build_suffix_pattern("ейш ейше")
RUSSIAN_VOWELS = "аеиоуыэюя"


def _consonant_vowel_pattern(word: str) -> str:
    """Map English vowels to ``v`` and all other characters to ``c``. A y after a consonant counts as a vowel."""
    pattern = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _is_short_stem(stem: str) -> bool:
    """Return whether the stem has measure 1 and ends in consonant-vowel-consonant (not w, x or y), like ``hop``."""
    return (
        _measure(stem) == 1
        and _consonant_vowel_pattern(stem).endswith("cvc")
        and stem[-1] not in "wxy"
    )


def _split_suffix(word: str, suffixes: Container[str]) -> tuple[str, str]:
    """Split a word into its stem and longest matching suffix. The suffix is empty if none matches."""
    for pos in range(max(len(word) - MAX_SUFFIX_LENGTH, 0), len(word)):
        if word[pos:] in suffixes:
            return word[:pos], word[pos:]
    return word, ""


def _replace_suffix(word: str, replacements: dict[str, str], least_measure: int) -> str:
    stem, suffix = _split_suffix(word, replacements)
    if (
        not suffix
        or _measure(stem) < least_measure
        or (suffix == "ion" and not stem.endswith(("s", "t")))
    ):
        return word
    return stem + replacements[suffix]


def _strip_plural(word: str) -> str:
    if word.endswith(("sses", "ies")):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_tense(word: str) -> str:
    stem, suffix = _split_suffix(word, ("eed", "ed", "ing"))
    if suffix == "eed":
        return stem + "ee" if _measure(stem) else word
    if not suffix or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(stem[-1] * 2) and _consonant_vowel_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _is_short_stem(stem) else stem


def english_stem(word: str) -> str:
    """Return the Porter stem, e.g. ``camp`` for ``camping`` and ``stori`` for ``stories``.

    Words shorter than three characters are returned unchanged.
    """
    if len(word) < 3 or not "a" <= word[-1] <= "z":
        return word
    word = _strip_tense(_strip_plural(word))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, least_measure=1)
    word = _replace_suffix(word, DERIVATIONAL_SUFFIXES, least_measure=1)
    word = _replace_suffix(word, RESIDUAL_SUFFIXES, least_measure=2)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short_stem(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


_FIRST_VOWEL = re.compile(f"[{RUSSIAN_VOWELS}]")
_CLOSED_SYLLABLE = re.compile(f"[{RUSSIAN_VOWELS}][^{RUSSIAN_VOWELS}]")
_GERUND = re.compile(f"{GERUND}$")
_REFLEXIVE = re.compile(f"{REFLEXIVE}$")
_INFLECTIONS = [
    re.compile(f"{suffix}$") for suffix in (f"{PARTICIPLE}?{ADJECTIVE}", VERB, NOUN)
]
_DERIVATIONAL = re.compile(f"{DERIVATIONAL}$")
_RESIDUAL_ENDING = re.compile(f"(?:(?<=н)н{SUPERLATIVE}?|{SUPERLATIVE}|ь)$")


def _strip_inflection(rv_region: str) -> str:
    if gerund_match := _GERUND.search(rv_region):
        return rv_region[: gerund_match.start()]
    rv_region = _REFLEXIVE.sub("", rv_region)
    for pattern in _INFLECTIONS:
        if suffix_match := pattern.search(rv_region):
            return rv_region[: suffix_match.start()]
    return rv_region


def russian_stem(word: str) -> str:
    """Return the Snowball stem, e.g. ``войн`` for ``войны``, normalizing ё to е.

    Suffixes are only removed from the RV region, the part after the first vowel.
    """
    word = word.replace("ё", "е")
    vowel = _FIRST_VOWEL.search(word)
    if not vowel:
        return word
    prefix = word[: vowel.end()]
    rv_region = _strip_inflection(word[vowel.end() :]).removesuffix("и")
    suffix_match = _DERIVATIONAL.search(rv_region)
    if (
        suffix_match
        and len(_CLOSED_SYLLABLE.findall(prefix + rv_region[: suffix_match.start()]))
        >= 2
    ):
        rv_region = rv_region[: suffix_match.start()]
    return prefix + _RESIDUAL_ENDING.sub("", rv_region)
