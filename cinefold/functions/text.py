"""Tokenize and analyze English and Russian text into search terms."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions import stemming
from cinefold.functions.stemming import english_stem, russian_stem

# Letters, numbers and underscores, optionally joined by single apostrophes or periods. The quantifiers are
# possessive so that a very long token cannot overflow the regex engine's stack.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"
POSSESSIVES = ("'s", "’s")

MAX_STOP_WORDS = 100_000
STEM_CACHE_SIZE = 200_000

# Pickle the analyzer code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(stemming)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, in order. ``keeper's`` and ``3.14`` are single tokens; ``sci-fi`` is two."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _dictionary_encode_terms(
    token_lists: pa.ListArray, to_term: Callable[[str], str | None]
) -> pa.DictionaryArray:
    """Flatten a batch of token lists into dictionary-encoded terms, calling ``to_term`` once per distinct token."""
    encoded_tokens = token_lists.flatten().dictionary_encode()
    terms = pa.array(map(to_term, encoded_tokens.dictionary.to_pylist()), pa.string())
    return terms.dictionary_encode().take(encoded_tokens.indices)


def _group_by_row(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)), values
    )


@dataclass(frozen=True)
class Analyzer:
    """Converts tokens to search terms. Documents and queries must use the same analyzer.

    Spark has no built-in stemmer, so stemming runs on Arrow batches. Tokens are deduplicated per batch and results
    are cached per task, so Python processes each distinct token about once per task. Joining to a stemmed
    vocabulary would instead shuffle every token occurrence on a heavily skewed join key.
    """

    english_stop_words: frozenset[str] = frozenset()
    russian_stop_words: frozenset[str] = frozenset()

    @classmethod
    def from_stop_words(
        cls, stop_words: DataFrame, max_words: int = MAX_STOP_WORDS
    ) -> "Analyzer":
        """Build an analyzer from a ``(word, lang)`` table.

        The stop words are serialized with every task, so more than ``max_words`` rows raises ``ValueError``.
        """
        rows = stop_words.select("word", "lang").take(max_words + 1)
        if len(rows) > max_words:
            raise ValueError(f"A stop list may hold at most {max_words} words")
        return cls(
            *(
                frozenset(row.word for row in rows if row.lang == lang)
                for lang in ("en", "ru")
            )
        )

    def term(self, token: str) -> str | None:
        """Return the search term for a token, or ``None`` for a stop word.

        Possessives are handled after the English stemmer, which has usually removed the ``s`` already,
        so ``keeper's`` becomes ``keeper'``.
        """
        if token in self.english_stop_words:
            return None
        stem = english_stem(token)
        if stem.endswith(POSSESSIVES):
            stem = stem[:-2]
        return None if stem in self.russian_stop_words else russian_stem(stem)

    def stems(self, token_list: Column) -> Column:
        """Stem each token in an array, mapping stop words to null. Return an empty array for null input."""

        @F.arrow_udf("array<string>")
        def stem_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            to_term = lru_cache(STEM_CACHE_SIZE)(self.term)
            for batch in batches:
                terms = _dictionary_encode_terms(batch, to_term).dictionary_decode()
                yield _group_by_row(
                    terms, batch.value_parent_indices().to_numpy(), len(batch)
                )

        return stem_tokens(token_list)

    def terms(self, text: Column | str) -> Column:
        """Extract search terms from text, preserving order and duplicates."""
        return F.array_compact(self.stems(tokens(text)))

    def term_counts(self, text: Column | str) -> Column:
        """Return term frequencies as a struct of distinct ``terms``, their ``counts`` and the ``total`` count.

        Counting within each row avoids the shuffle of a ``groupBy`` over all tokens.
        """

        @F.arrow_udf(
            "struct<terms: array<string>, counts: array<bigint>, total: bigint>"
        )
        def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            to_term = lru_cache(STEM_CACHE_SIZE)(self.term)
            for batch in batches:
                terms = _dictionary_encode_terms(batch, to_term)
                row_indices = (
                    batch.value_parent_indices().filter(terms.is_valid()).to_numpy()
                )
                stride = len(terms.dictionary) + 1
                row_term_keys, counts = np.unique(
                    row_indices * stride + terms.indices.drop_null().to_numpy(),
                    return_counts=True,
                )
                term_rows, term_codes = np.divmod(row_term_keys, stride)
                fields = {
                    "terms": _group_by_row(
                        terms.dictionary.take(term_codes), term_rows, len(batch)
                    ),
                    "counts": _group_by_row(pa.array(counts), term_rows, len(batch)),
                    "total": pa.array(np.bincount(row_indices, minlength=len(batch))),
                }
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

        return count_terms(tokens(text))

    def is_stop_word(self, token: Column) -> Column:
        """Return whether the unstemmed token is an English or Russian stop word."""
        return token.isin(sorted(self.english_stop_words | self.russian_stop_words))
