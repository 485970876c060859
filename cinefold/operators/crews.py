"""Find frequent collaborators and films with similar crews, based on shared credits.

Both results are exact. To avoid generating all pairs per film or per person, both use prefix filtering to prune the
credits that cannot be a pair's first match. The ordering ensures that these are the credits in the largest groups.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.operators.denormalize import filter_by_foreign_key
from cinefold.operators.network import (
    FILM,
    FILM_NO,
    PERSON,
    PERSON_NO,
    ensure_node_indices,
)
from cinefold.operators.ranking import add_row_numbers
from cinefold.session import get_shuffle_partitions
from cinefold.sources.scratch import materialize, materialize_if_nonempty

ROWS_PER_BLOCK = 500


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys into a grid of blocks spread across tasks.

    Spark's built-in skew handling uses the join's input size, so it misses keys that are skewed only in the output.
    For the same reason the partition count is fixed; otherwise Spark would coalesce the small blocks.
    """
    sides = left.select(join_key, F.lit(True).alias("is_left")).union(
        right.select(join_key, F.lit(False))
    )
    grid_sizes = sides.groupBy(join_key).agg(
        F.ceil(F.count_if("is_left") / rows_per_block).alias("_across"),
        F.ceil(F.count_if(~F.col("is_left")) / rows_per_block).alias("_down"),
    )
    skewed_keys = materialize_if_nonempty(
        grid_sizes.filter(F.col("_across") * F.col("_down") > 1)
    )
    if skewed_keys is None:
        return left.join(right, join_key)
    salted_key = [join_key, "_across", "_down"]

    def add_salt(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        return (
            df.join(skewed_keys, join_key, "left")
            .fillna(1, [hash_axis, replication_axis])
            .withColumn(hash_axis, F.pmod(F.xxhash64(*df.columns), F.col(hash_axis)))
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_key)
        )

    joined = add_salt(left, "_across", "_down").join(
        add_salt(right, "_down", "_across"), salted_key
    )
    return joined.drop("_across", "_down")


def frequent_collaborators(
    films: DataFrame, people: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return director-actor pairs with at least two shared ``films``, and the mean rating of those films.

    The smaller of two shared films cannot be either person's largest. Candidate generation therefore excludes each
    person's largest film, so a single film with a huge cast produces no pairs. This misses at most one shared film
    per pair, which is looked up afterwards.
    """
    role = F.col("role")
    cast = materialize(
        filter_by_foreign_key(
            credits.filter(role.isin("director", "actor")).distinct(), PERSON, people
        )
    )
    film_stats = materialize(
        cast.groupBy(FILM)
        .agg(
            (
                F.count_if(role == "director").cast("double")
                * F.count_if(role == "actor")
            ).alias("pairings")
        )
        .filter(F.col("pairings") > 0)
        .join(films.select(F.col("id").alias(FILM), "rating"), FILM)
        .select(FILM, F.struct("pairings", FILM, "rating").alias("film"))
    )
    film_credits = cast.join(film_stats, FILM)
    person_stats = film_credits.groupBy(PERSON, "role").agg(
        F.max("film").alias("largest"), F.count("*").alias("films")
    )
    pruned_credits = materialize(
        film_credits.join(
            materialize(person_stats.filter(F.col("films") > 1)), [PERSON, "role"]
        )
        .filter(F.col(FILM) != F.col("largest")[FILM])
        .select(FILM, PERSON, "role", "largest", "film.rating")
    )

    def select_role(role_name: str, *extra_columns: str) -> DataFrame:
        columns = F.col(PERSON).alias(f"{role_name}_id"), F.col("largest").alias(
            f"{role_name}_largest"
        )
        return pruned_credits.filter(role == role_name).select(
            FILM, *columns, *extra_columns
        )

    candidates = (
        join_in_blocks(select_role("director", "rating"), select_role("actor"), FILM)
        .filter(F.col("director_id") != F.col("actor_id"))
        .groupBy("director_id", "actor_id", "director_largest", "actor_largest")
        .agg(
            F.count("*").alias("films"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    return _add_largest_shared_film(candidates, cast).filter(F.col("films") >= 2)


def _add_largest_shared_film(pairs: DataFrame, cast: DataFrame) -> DataFrame:
    """Add the smaller of the two people's largest films to each pair's totals, if both are credited on it."""
    use_director_film = F.col("director_largest") <= F.col("actor_largest")
    pruned_film = F.least("director_largest", "actor_largest")
    probes = pairs.withColumns(
        {
            FILM: pruned_film[FILM],
            PERSON: F.when(use_director_film, F.col("actor_id")).otherwise(
                F.col("director_id")
            ),
            "role": F.when(use_director_film, "actor").otherwise("director"),
            "rating": pruned_film["rating"],
        }
    )
    is_shared = F.col("joint").isNotNull()
    rating = F.when(is_shared, F.col("rating"))
    rating_sum = F.zeroifnull("rating_sum") + F.zeroifnull(rating)
    return probes.join(
        cast.withColumn("joint", F.lit(True)), [FILM, PERSON, "role"], "left"
    ).select(
        "director_id",
        "actor_id",
        (F.col("films") + is_shared.cast("int")).alias("films"),
        F.try_divide(rating_sum, F.col("rated") + rating.isNotNull().cast("int")).alias(
            "avg_rating"
        ),
    )


def find_similar_films(
    pairs: DataFrame, threshold: Fraction = Fraction(3, 5), min_crew_size: int = 3
) -> DataFrame:
    """Return all pairs of films whose crews have a Jaccard ``similarity`` of at least ``threshold``.

    Uses prefix filtering, with each crew sorted by ascending film count. A pair's first shared person must be followed
    by enough people in both crews to reach the threshold, which prunes the most frequent people (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Candidates are then verified on their full crews.
    """
    pairs = ensure_node_indices(pairs)
    film_ids = materialize(pairs.select(FILM_NO, FILM).distinct())
    similar = _find_similar_crews(
        pairs.select(FILM_NO, PERSON_NO).toDF(FILM, PERSON), threshold, min_crew_size
    )
    with_ids = similar.join(film_ids.toDF("small", "one"), "small").join(
        film_ids.toDF("large", "other"), "large"
    )
    ordered_ids = F.least("one", "other").alias("film_a"), F.greatest(
        "one", "other"
    ).alias("film_b")
    return with_ids.select(*ordered_ids, "shared_people", "similarity")


def _find_similar_crews(
    pairs: DataFrame, threshold: Fraction, min_crew_size: int
) -> DataFrame:
    """Return the film pairs for :func:`find_similar_films`, ordered by crew size as ``small`` and ``large``."""
    degrees = materialize(
        pairs.groupBy(PERSON)
        .agg(F.count("*").alias("career"))
        .filter(F.col("career") > 1)
    )
    sizes = materialize(
        pairs.groupBy(FILM)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_crew_size)
    )
    # A person's row number by descending film count equals the length of their suffix in ascending order.
    crews = add_row_numbers(
        pairs.join(degrees, PERSON).join(sizes, FILM),
        [FILM],
        [F.desc("career"), PERSON],
        "rest",
    )

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    def get_prefixes(side: str, best_case_size_column: str) -> DataFrame:
        prefixes = crews.filter(
            meets_threshold(F.col("rest"), F.col("size"), F.col(best_case_size_column))
        )
        return prefixes.select(
            PERSON,
            F.struct("size", FILM).alias(side),
            F.col("rest").alias(f"{side}_rest"),
        )

    small = F.col("small")
    large = F.col("large")
    overlap = F.col("shared_people")
    candidates = materialize(
        join_in_blocks(
            get_prefixes("small", "size"), get_prefixes("large", "rest"), PERSON
        )
        .filter(
            (small < large)
            & meets_threshold(
                F.least("small_rest", "large_rest"), small["size"], large["size"]
            )
        )
        .select("small", "large")
        .distinct()
    )
    return (
        join_in_blocks(candidates.withColumn(FILM, small[FILM]), pairs, FILM)
        .withColumn(FILM, large[FILM])
        .join(pairs, [FILM, PERSON], "left_semi")
        .groupBy("small", "large")
        .agg(F.count("*").alias("shared_people"))
        .filter(meets_threshold(overlap, small["size"], large["size"]))
        .select(
            small[FILM].alias("small"),
            large[FILM].alias("large"),
            overlap,
            (overlap / (small["size"] + large["size"] - overlap)).alias("similarity"),
        )
    )
