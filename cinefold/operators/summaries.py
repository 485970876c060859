"""Catalog aggregations by person and genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import collect_in_order, matching_labels
from cinefold.functions.documents import is_displayed_role
from cinefold.operators.denormalize import filter_by_foreign_key
from cinefold.operators.ranking import top_k
from cinefold.schemas import ROLE_LISTS
from cinefold.sources.catalog import Catalog
from cinefold.sources.scratch import materialize
from cinefold.sources.tables import repartition_if_small

ROLES = sorted(ROLE_LISTS)


def build_person_documents(
    films: DataFrame, people: DataFrame, credits: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build one document per person with their displayed roles, film count, mean rating and ``top_n`` best-rated films.

    Films are limited before being collected, so the array stays bounded even for a person credited on most films.
    """
    filmography = materialize(
        credits.filter(F.col("role").isin(ROLES))
        .groupBy("person_id", F.col("film_work_id").alias("id"))
        .agg(*(F.bool_or(F.col("role") == role).alias(role) for role in ROLES))
        .join(films.select("id", "title", "rating"), "id")
    )
    person_stats = filmography.groupBy("person_id").agg(
        matching_labels((role, F.bool_or(role)) for role in ROLES).alias("roles"),
        F.count("*").alias("films"),
        F.avg("rating").alias("avg_rating"),
    )
    best_films = (
        top_k(
            filmography,
            ["person_id"],
            [F.desc_nulls_last("rating"), "id"],
            top_n,
            "place",
        )
        .groupBy("person_id")
        .agg(
            collect_in_order("place", F.struct("id", "title", "rating")).alias(
                "best_films"
            )
        )
    )
    return (
        people.select(F.col("id").alias("person_id"), "full_name")
        .join(person_stats, "person_id", "left")
        .join(best_films, "person_id", "left")
        .fillna({"films": 0})
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("roles", "best_films")}
        )
        .withColumnRenamed("person_id", "id")
    )


def build_genre_documents(
    films: DataFrame, genres: DataFrame, links: DataFrame
) -> DataFrame:
    """Build one document per genre with its film count, rated film count, mean rating and latest film edit time."""
    genre_stats = (
        links.distinct()
        .join(
            films.select(F.col("id").alias("film_work_id"), "rating", "modified"),
            "film_work_id",
        )
        .groupBy(F.col("genre_id").alias("id"))
        .agg(
            F.count("*").alias("films"),
            F.count("rating").alias("rated_films"),
            F.avg("rating").alias("avg_rating"),
            F.max("modified").alias("last_film_change"),
        )
    )
    return (
        genres.select("id", "name")
        .join(genre_stats, "id", "left")
        .fillna(0, ["films", "rated_films"])
    )


def find_duplicate_names(
    films: DataFrame, people: DataFrame, credits: DataFrame
) -> DataFrame:
    """Find names shared by multiple people in the same film and role, with their sorted ``person_ids``."""
    names = people.filter(F.col("full_name").isNotNull()).select(
        F.col("id").alias("person_id"), "full_name"
    )
    duplicates = (
        repartition_if_small(
            credits.filter(F.col("role").isin(ROLES)), "film_work_id", "person_id"
        )
        .join(names, "person_id")
        .groupBy("film_work_id", "role", "full_name")
        .agg(F.sort_array(F.collect_set("person_id")).alias("person_ids"))
        .filter(F.size("person_ids") > 1)
    )
    return filter_by_foreign_key(duplicates, "film_work_id", films)


def compute_change_fanout(catalog: Catalog) -> DataFrame:
    """Compute the fan-out of an edit to each genre and person.

    ``films`` counts the films to refresh, ``share`` is their fraction of all films, and ``visible_in`` counts those
    that display the genre or person.
    """

    def compute_fanout(source: str, links: DataFrame, is_visible: Column) -> DataFrame:
        pairs = links.groupBy(F.col(f"{source}_id").alias("id"), "film_work_id").agg(
            F.bool_or(is_visible).alias("shown")
        )
        counts = (
            filter_by_foreign_key(pairs, "film_work_id", catalog.film_work)
            .groupBy("id")
            .agg(F.count("*").alias("films"), F.count_if("shown").alias("visible_in"))
        )
        fanout = catalog.table(source).join(counts, "id", "left")
        return fanout.select(F.lit(source).alias("source"), "id", "films", "visible_in")

    total_films = catalog.film_work.agg(F.count("*")).scalar()
    return (
        compute_fanout("genre", catalog.genre_film_work, F.lit(True))
        .unionByName(
            compute_fanout("person", catalog.person_film_work, is_displayed_role())
        )
        .withColumn("share", F.try_divide("films", total_films))
        .fillna(0, ["films", "visible_in", "share"])
    )
