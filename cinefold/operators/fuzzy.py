"""Fuzzy matching of query terms against the vocabulary, using blocking to avoid an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import with_pushdown_barrier
from cinefold.functions.edits import allowed_edits, edit_distance
from cinefold.operators.ranking import top_k
from cinefold.schemas import TEXT_FIELDS
from cinefold.sources.scratch import materialize

MAX_EXPANSIONS = 50
QUERY_TERM_KEY = ["field", "query_term"]

# Blocking keys are built from a prefix of this length, which limits them to 37 per term.
BLOCKING_KEY_LENGTH = 8
# Terms of this length or longer share one length bucket.
MAX_LENGTH_BUCKET = 64
# Full titles often share a prefix, so keywords longer than the blocking key are salted into this many buckets.
KEYWORD_PARTS = 16


def _with_blocking_keys(df: DataFrame, term_col: str, max_edits_col: str) -> DataFrame:
    """Explode each row into one row per blocking ``key``. Two terms within the edit limit always share a key.

    This is the symmetric delete method: deleting at most one character from each term cancels any single edit, and
    the same holds for their prefixes. The keys are the prefix with up to ``max_edits_col`` characters deleted. They
    only generate candidate pairs, which are then compared on the full terms.
    """

    def expand_deletions(keyed_df: DataFrame, edit_number: int) -> DataFrame:
        # Position 0 means no deletion. Deletions go right to left, so that no set of positions is generated twice.
        max_position = F.when(
            F.col(max_edits_col) >= edit_number, F.greatest(F.col("at") - 1, F.lit(0))
        ).otherwise(0)
        variant = F.when(
            F.col("at") > 0, F.overlay("key", F.lit(""), "at", 1)
        ).otherwise(F.col("key"))
        return keyed_df.withColumn(
            "at", F.explode(F.sequence(F.lit(0), max_position))
        ).withColumn("key", variant)

    prefixes = df.withColumn(
        "key", F.substring(term_col, 1, BLOCKING_KEY_LENGTH)
    ).withColumn("at", F.length("key") + 1)
    return expand_deletions(expand_deletions(prefixes, 1), 2).drop("at")


def _length_bucket(length: Column) -> Column:
    return F.least(length, F.lit(MAX_LENGTH_BUCKET))


def find_fuzzy_matches(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find every vocabulary ``(field, term, df)`` within the allowed ``edits`` of each ``(field, query_term)``.

    Candidates come from an equi-join on field, length and blocking key, which has no false negatives. Keys are only
    generated for terms whose length is within the edit limit of some query term.
    """
    query_term = F.col("query_term")
    term = F.col("term")
    max_edits = F.col("allowed")
    lengths = F.sequence(
        _length_bucket(F.length(query_term) - max_edits),
        _length_bucket(F.length(query_term) + max_edits),
    )
    queries = query_terms.select(
        *QUERY_TERM_KEY, allowed_edits(query_term).alias("allowed")
    ).distinct()
    num_salts = F.when(
        F.col("field").isin(*TEXT_FIELDS) | (F.col("length") <= BLOCKING_KEY_LENGTH), 1
    ).otherwise(KEYWORD_PARTS)
    queries = queries.withColumn("length", F.explode(lengths)).withColumn(
        "part", F.explode(F.sequence(F.lit(1), num_salts))
    )
    probes = materialize(_with_blocking_keys(queries, "query_term", "allowed"))
    # At most one row per declared field and length bucket, so this is safe to broadcast.
    edit_limits = F.broadcast(
        probes.groupBy("field", "length").agg(F.max(max_edits).alias("reach"))
    )
    eligible_terms = vocabulary.withColumn(
        "length", _length_bucket(F.length(term))
    ).join(edit_limits, ["field", "length"])
    candidates = (
        _with_blocking_keys(
            eligible_terms.withColumn("part", F.pmod(F.hash(term), num_salts) + 1),
            "term",
            "reach",
        )
        .join(probes, ["field", "length", "key", "part"])
        .select(*QUERY_TERM_KEY, "allowed", "term", "df")
        .distinct()
    )
    with_distances = candidates.withColumn(
        "edits", with_pushdown_barrier(edit_distance(query_term, term))
    )
    return with_distances.filter(F.col("edits") <= max_edits).drop("allowed")


def expand_query_terms(
    query_terms: DataFrame, vocabulary: DataFrame, limit: int = MAX_EXPANSIONS
) -> DataFrame:
    """Return the top ``limit`` fuzzy matches per query term, weighted by 1 - edits / length of the shorter term."""
    min_length = F.least(F.length("query_term"), F.length("term"))
    weight = F.when(F.col("edits") == 0, 1.0).otherwise(1 - F.col("edits") / min_length)
    weighted_matches = find_fuzzy_matches(query_terms, vocabulary).withColumn(
        "weight", weight
    )
    return top_k(
        weighted_matches, QUERY_TERM_KEY, [F.desc("weight"), "term"], limit, "place"
    ).drop("place")


def suggest_spellings(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Suggest the closest match, if any, for each request's out-of-vocabulary terms. Ties go to the highest ``df``."""
    known_terms = vocabulary.select("field", F.col("term").alias("query_term"))
    unknown_terms = materialize(
        query_terms.select("request_id", *QUERY_TERM_KEY)
        .distinct()
        .join(known_terms, QUERY_TERM_KEY, "left_anti")
    )
    best_matches = top_k(
        find_fuzzy_matches(unknown_terms, vocabulary),
        QUERY_TERM_KEY,
        ["edits", F.desc("df"), "term"],
        1,
        "place",
    )
    return unknown_terms.join(best_matches, QUERY_TERM_KEY, "left").select(
        "request_id",
        "query_term",
        F.col("term").alias("suggestion"),
        "edits",
        F.col("df").alias("doc_count"),
    )
