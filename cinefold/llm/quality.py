"""Text quality filters: a table of threshold rules compiled into a single projection of built-in functions.

Each text is evaluated independently, so there is no shuffle and no Python on the executors. Words are delimited by
ASCII whitespace. Lines are delimited by ``\\n`` and are counted only if they contain a word.

Null or empty text has no words and fails. Texts are never truncated, and run time is roughly linear in their length.
Duplicate rows and rows with a null id are evaluated like any other. No other columns are read.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import matching_labels, bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# The most common function words in English, German, Spanish and French.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    au avec dans de des du en est et la le les par pas pour que qui sur un une
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Requires ``measure``, divided by ``per`` if given, to be within the inclusive bounds.

    Ratios of small counts are unreliable, so the rule applies only when ``per`` is at least ``support``.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    support: int = 1

    def broken(self, metrics: Column) -> Column:
        """Return whether the metrics violate the rule, using integer arithmetic to avoid rounding errors."""
        value = metrics[self.measure]
        total = metrics[self.per] if self.per else F.lit(1)
        out_of_bounds = F.lit(False)
        for bound, sign in ((self.at_least, -1), (self.at_most, 1)):
            if bound is not None:
                ratio = Fraction(bound).limit_denominator()
                out_of_bounds |= (
                    sign * (value * ratio.denominator - total * ratio.numerator) > 0
                )
        return (total >= self.support) & out_of_bounds


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02, support=50),
    QualityRule("stutter", "n_stutter_words", per="n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5, support=4),
    QualityRule(
        "unfinished_lines", "n_finished_lines", per="n_lines", at_least=0.1, support=8
    ),
)


def _zip_with_lead(items: Column, offset: int, combine) -> Column:
    """Combine each element with the one ``offset`` positions ahead, or with null past the end of the array."""
    return bind_once(
        items,
        lambda arr: F.zip_with(arr, F.slice(arr, offset + 1, F.size(arr)), combine),
    )


def _may_have_repeats(words: Column) -> Column:
    """Return false if no n-gram repeats. N-gram hashes are built by doubling, in three passes instead of eight."""
    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = _zip_with_lead(
            hashes, step, lambda left, right: F.xxhash64(left, right)
        )
        width = width + step
    return F.size(F.array_distinct(hashes)) < F.size(words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram)
    )
    starts = bind_once(ngrams, find_duplicate_starts)
    span_lengths = _zip_with_lead(
        starts,
        1,
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    total = F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        (F.size(words) > REPEAT_WINDOW) & _may_have_repeats(words), total
    ).otherwise(0)


def compute_text_metrics(
    text: Column, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts that rules can reference. Stop words match in lowercase or capitalised form."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def count_occurrences(symbol: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(symbol)))

    def has_terminal_punctuation(line: Column) -> Column:
        return F.right(F.rtrim(line, F.lit(" \t\r\"'”»)")), F.lit(1)).isin(*".!?…")

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.concat_ws("", words)),
            "n_symbols": sum(map(count_occurrences, SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_stutter_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(F.filter(lines, has_terminal_punctuation)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_metrics(words, lines)),
    )


def broken_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the violated rules, in the order they appear in ``rules``."""
    return matching_labels((rule.name, rule.broken(metrics)) for rule in rules).cast(
        "array<string>"
    )


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, metrics, ``broken_rules`` and a ``kept`` flag that is true if all rules pass."""
    metrics_df = documents.select(
        id_column, compute_text_metrics(F.col(text_column), stop_words)
    ).toDF("id", "all")
    violations = broken_rules(F.col("all"), rules)
    return metrics_df.select(
        F.col("id").alias(id_column),
        "all.*",
        violations.alias("broken_rules"),
        (F.size(violations) == 0).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    metrics = compute_text_metrics(F.col(text_column), stop_words)
    return documents.filter(
        bind_once(
            metrics, lambda values: F.size(broken_rules(values, rules))
        ).eqNullSafe(0)
    )
