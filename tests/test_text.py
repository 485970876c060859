"""Tests for tokenization, stemming and fuzzy matching."""

from collections import Counter
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from cinefold.functions import stemming
from cinefold.functions.stemming import english_stem, russian_stem
from cinefold.functions.text import Analyzer, tokens
from cinefold.operators.fuzzy import expand_query_terms, find_fuzzy_matches
from cinefold.schemas import LONG, STRING, struct_of
from cinefold.sources.stop_words import load_default_stop_words
from cinefold.sources.tables import create_literal_df
from tests.support import run_reference_query, collect_records, write_tables

# Example word:stem pairs from the published descriptions of the two stemming algorithms.
ENGLISH_STEMS = """
    caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor
    sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss
    fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    digitizer:digit vietnamization:vietnam operator:oper feudalism:feudal decisiveness:decis hopefulness:hope
    sensibiliti:sensibl triplicate:triplic formative:form electrical:electr goodness:good revival:reviv
    allowance:allow airliner:airlin replacement:replac adoption:adopt communism:commun effective:effect
    probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil
    possibly:possibl archaeology:archaeolog as:as
"""
RUSSIAN_STEMS = """
    вагонов:вагон важная:важн важнейшими:важн важничал:важнича важности:важност валялась:валя валяются:валя
    вальсишку:вальсишк павловной:павловн павшего:павш падавшего:пада падают:пада падение:паден пакостей:пакост
    пальцами:пальц пальтишко:пальтишк войны:войн звёздные:звездн прочитав:прочита длинный:длин
"""


def parse_stem_pairs(text):
    return dict(pair.split(":") for pair in text.split())


@pytest.mark.parametrize(
    ("stem", "examples"), [(english_stem, ENGLISH_STEMS), (russian_stem, RUSSIAN_STEMS)]
)
def test_stemmers_match_published_examples(stem, examples):
    assert {
        word: stem(word) for word in parse_stem_pairs(examples)
    } == parse_stem_pairs(examples)


def test_stems_of_synthetic_words_match_reference_sql(tmp_path):
    english_suffixes = [
        *stemming.DOUBLE_SUFFIXES,
        *stemming.DERIVATIONAL_SUFFIXES,
        *stemming.RESIDUAL_SUFFIXES,
        "ll",
        "y",
        "e",
        "",
    ]
    russian_suffixes = "а я ив авш ующ енн нн ейш ост ость ова и ь ".split(" ")
    russian_endings = (
        "в вшись ими ого ая ла ете уйте ишь ую иями ием ах ья ено ны й ю е ".split(" ")
    )
    words = [
        *map(
            "".join,
            product(
                ["b", "a", "hop", "sayy", "tutt", "relat", "ё"],
                english_suffixes,
                ["", "s", "ed", "ing", "'s"],
            ),
        ),
        *map(
            "".join,
            product(
                ["", "ст", "да", "вел", "молод"],
                russian_suffixes,
                russian_endings,
                ["", "ся", "сь"],
            ),
        ),
    ]
    data_dir = write_tables(
        tmp_path, {"movies": [{"id": "f1", "description": " ".join(words)}]}
    )
    expected = {
        row["token"]: row["term"]
        for row in collect_records(run_reference_query(data_dir, "stem_vocabulary"))
    }
    assert len(expected) > 5000
    assert {token: Analyzer().term(token) for token in expected} == expected


def test_analyzer_applies_token_filters_in_declared_order(spark):
    analyzer = Analyzer.from_stop_words(load_default_stop_words(spark))
    assert [analyzer.term(token) for token in ("the", "и", "keeper's", "it's")] == [
        None,
        None,
        "keeper'",
        "it'",
    ]


def test_tokenizer_handles_unicode_and_long_tokens(spark):
    long_token = ".".join("a" * 20_000)
    text = f"Keeper's 3.14, sci-fi N/A 'quoted' end. ЁЛКА ΟΔΟΣ cafés a..b {long_token}"
    assert spark.range(1).select(tokens(F.lit(text))).first()[0] == [
        *"keeper's 3.14 sci fi n a quoted end ёлка οδος cafe s a b".split(),
        long_token,
    ]


def test_term_counts_match_terms_across_arrow_batches(spark, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    analyzer = Analyzer(frozenset({"the"}))
    texts = [
        None,
        "",
        "the",
        "The the",
        "camps the camping lake",
        None,
        "lake " * 5000 + "end",
    ]
    texts_df = create_literal_df(
        spark, [{"text": text} for text in texts], struct_of(text=STRING)
    ).coalesce(1)
    results = texts_df.select(
        analyzer.terms("text"), analyzer.term_counts("text")
    ).collect()
    assert [terms for terms, _ in results] == [
        [],
        [],
        [],
        [],
        ["camp", "camp", "lake"],
        [],
        ["lake"] * 5000 + ["end"],
    ]
    for terms, term_counts in results:
        assert (
            dict(zip(term_counts.terms, term_counts.counts, strict=True)),
            term_counts.total,
        ) == (Counter(terms), len(terms))


@cache
def brute_force_edits(left, right):
    if not left or not right:
        return len(left + right)
    costs = [
        brute_force_edits(left[1:], right[1:]) + (left[0] != right[0]),
        brute_force_edits(left[1:], right) + 1,
        brute_force_edits(left, right[1:]) + 1,
    ]
    if len(left) > 1 and left[:2] == right[:2][::-1]:
        costs.append(brute_force_edits(left[2:], right[2:]) + 1)
    return min(costs)


def create_fuzzy_inputs(spark, query_terms, vocabulary):
    query_rows = [{"field": "title", "query_term": term} for term in query_terms]
    vocabulary_rows = [{"field": "title", "term": term, "df": 1} for term in vocabulary]
    return (
        create_literal_df(
            spark, query_rows, struct_of(field=STRING, query_term=STRING)
        ),
        create_literal_df(
            spark, vocabulary_rows, struct_of(field=STRING, term=STRING, df=LONG)
        ),
    )


def test_fuzzy_matches_equal_brute_force_results(spark):
    short_terms = [
        "".join(letters)
        for length in range(7)
        for letters in product("aя𝒜", repeat=length)
    ]
    # These terms vary on both sides of two boundaries: the end of the blocking key and the last length bucket.
    long_terms = [
        prefix + word + suffix
        for prefix, suffix in [("abcde", "z"), ("", "b" * 61)]
        for word in short_terms[:121]
    ]
    vocabulary = short_terms + long_terms
    query_terms = short_terms[::37] + long_terms[::20]
    expected = {
        (query, term): brute_force_edits(query, term)
        for query, term in product(query_terms, vocabulary)
        if abs(len(query) - len(term)) <= 2
        and brute_force_edits(query, term) <= (len(query) > 2) + (len(query) > 5)
    }
    actual = collect_records(
        find_fuzzy_matches(*create_fuzzy_inputs(spark, query_terms, vocabulary))
    )
    assert {
        (row["query_term"], row["term"]): row["edits"] for row in actual
    } == expected
    assert len(actual) == len(expected)


def test_query_term_expands_to_fifty_nearest_terms(spark):
    vocabulary = [f"reel{i:02}" for i in range(100)]
    expansions = collect_records(
        expand_query_terms(*create_fuzzy_inputs(spark, ["reel42"], vocabulary))
    )
    nearest_terms = sorted(
        vocabulary, key=lambda term: (brute_force_edits("reel42", term), term)
    )[:50]
    assert sorted(row["term"] for row in expansions) == sorted(nearest_terms)
