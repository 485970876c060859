"""Typing errors between two terms.

An edit inserts, deletes or replaces one character, or swaps two neighbours; no stretch is edited twice.
Searches allow two edits at most, which lets built-in functions do the counting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.arrays import bind_once

MAX_EDITS = 2


def allowed_edits(term: Column) -> Column:
    """No edit for a term of up to two characters, one for three to five, and two beyond."""
    length = F.length(term)
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(MAX_EDITS)


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Both words of a pair without the start they share, and then reversed."""
    differs = F.zip_with(
        F.split(pair[0], ""),
        F.split(pair[1], ""),
        lambda left, right: ~left.eqNullSafe(right),
    )
    first_difference = F.array_position(F.array_append(differs, True), True).cast("int")
    return bind_once(
        first_difference,
        lambda at: F.transform(pair, lambda word: F.reverse(F.substr(word, at))),
    )


def _trimmed_edit_distance(cores: Column) -> Column:
    """Edits between words that differ at both ends. With two edits at most, a swap can only sit at an end."""
    left, right = cores[0], cores[1]
    shorter = F.least(F.length(left), F.length(right))

    def swapped(at: int) -> Column:
        return F.substring(left, at, 2) == F.reverse(F.substring(right, at, 2))

    def with_swaps(front: int, back: int) -> Column:
        swaps = front + back
        rests = [
            F.substring(word, 2 * front + 1, F.length(word) - 2 * swaps)
            for word in (left, right)
        ]
        further = F.nullif(F.levenshtein(*rests, MAX_EDITS - swaps), F.lit(-1))
        return F.when(shorter >= 2 * swaps, further + swaps)

    return F.least(
        with_swaps(0, 0),
        F.when(swapped(1), with_swaps(1, 0)),
        F.when(swapped(-2), with_swaps(0, 1)),
        F.when(swapped(1) & swapped(-2), with_swaps(1, 1)),
    )


def edit_distance(left: Column, right: Column) -> Column:
    """The fewest edits that turn one term into the other, or null if that takes more than two."""
    without_start = bind_once(F.array(left, right), _strip_common_prefix_and_reverse)
    cores = bind_once(without_start, _strip_common_prefix_and_reverse)
    return bind_once(cores, _trimmed_edit_distance)
