"""Denormalize the five catalog tables into one nested document per film.

Genres and credits are aggregated by film separately before being joined to the films. A flat five-way join would
produce the cross product of each film's genres and credits, and carry its description through the aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.documents import names_of
from cinefold.schemas import NAME_LISTS, PERSON_LISTS, ROLE_LISTS
from cinefold.sources.catalog import Catalog
from cinefold.sources.screens import apply_bloom_filter
from cinefold.sources.tables import repartition_if_small


def join_genres(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Return ``(film_work_id, genre_id, name)`` per genre link. A link to a missing genre has a null name."""
    genre_names = genres.select(F.col("id").alias("genre_id"), "name")
    return links.join(genre_names, "genre_id", "left").select(
        "film_work_id", "genre_id", "name"
    )


def join_people(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``(film_work_id, role, person)`` per credit. A missing person has a null id and name."""
    person = F.struct("id", F.col("full_name").alias("name"))
    joined = credits.join(people, F.col("person_id") == F.col("id"), "left")
    return joined.select("film_work_id", "role", person.alias("person"))


def collect_genres(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Return ``(id, genres)`` per linked film, with distinct genre names sorted ascending and any null last."""
    # collect_set drops nulls, so wrap each name in a struct, which also sorts the null last.
    entry = F.struct(F.col("name").isNull().alias("unnamed"), "name")
    by_film = join_genres(links, genres).groupBy(F.col("film_work_id").alias("id"))
    return by_film.agg(F.sort_array(F.collect_set(entry))["name"].alias("genres"))


def collect_people_by_role(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``(id, directors, actors, writers)`` per credited film: distinct people sorted by id, or null if none."""
    role_credits = credits.filter(F.col("role").isin(*ROLE_LISTS))
    crews = (
        join_people(repartition_if_small(role_credits, "film_work_id"), people)
        .groupBy(F.col("film_work_id").alias("id"))
        .agg(F.sort_array(F.collect_set(F.struct("role", "person"))).alias("crew"))
    )

    def filter_by_role(role: str) -> Column:
        members = F.filter("crew", lambda credit: credit["role"] == role)["person"]
        return F.when(F.array_contains("crew.role", role), members)

    return crews.select(
        "id",
        *(filter_by_role(role).alias(column) for role, column in ROLE_LISTS.items()),
    )


def project_document(films: DataFrame) -> DataFrame:
    """Project film rows with their genre and person arrays onto the eleven document columns."""
    return films.select(
        "id",
        "title",
        "description",
        F.col("rating").alias("imdb_rating"),
        F.coalesce("genres", F.array(F.lit(None).cast("string"))).alias("genres"),
        *PERSON_LISTS,
        *(
            names_of(F.col(people_col)).alias(names_col)
            for people_col, names_col in NAME_LISTS.items()
        ),
    )


def build_film_documents(catalog: Catalog) -> DataFrame:
    """Build one document per film from all its genre links and credits."""
    genres = collect_genres(catalog.genre_film_work, catalog.genre)
    people = collect_people_by_role(catalog.person_film_work, catalog.person)
    return project_document(
        catalog.film_work.join(genres, "id", "left").join(people, "id", "left")
    )


def filter_by_foreign_key(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Keep the rows whose ``column`` matches an ``id`` in ``parent_df``."""
    return df.join(
        parent_df.select(F.col("id").alias(column)), column, "left_semi"
    ).select(*df.columns)


def left_join_from_films(df: DataFrame, films: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` matches a film, plus a null-padded row for each unmatched film.

    Equivalent to a left join from the films, but written so that Spark can split skewed join keys.
    """
    unmatched_films = films.select("id").join(
        df.select("id").distinct(), "id", "left_anti"
    )
    return filter_by_foreign_key(df, "id", films).unionByName(
        unmatched_films, allowMissingColumns=True
    )


def restrict_to_films(
    catalog: Catalog, film_ids: DataFrame, exact_links: bool = True
) -> Catalog:
    """Filter the catalog to the given films and their links, so that nothing else is aggregated or joined.

    If ``exact_links`` is false, some links of other films may remain. This saves a shuffle when the links are joined
    to films later.
    """
    distinct_ids = film_ids.select("id").distinct()

    def filter_links(links: DataFrame) -> DataFrame:
        candidates = apply_bloom_filter(
            links, film_ids.select(F.col("id").alias("film_work_id"))
        )
        return (
            filter_by_foreign_key(candidates, "film_work_id", film_ids)
            if exact_links
            else candidates
        )

    # Avoid a semi-join: Spark would push it into each part of a table with changes, then reshuffle the text columns.
    films = apply_bloom_filter(catalog.film_work, film_ids.select("id")).join(
        distinct_ids, "id"
    )
    return catalog._replace(
        film_work=films,
        genre_film_work=filter_links(catalog.genre_film_work),
        person_film_work=filter_links(catalog.person_film_work),
    )


def build_documents_for_films(catalog: Catalog, film_ids: DataFrame) -> DataFrame:
    """Build complete documents for the given film ids, skipping ids that are not in the catalog."""
    return build_film_documents(restrict_to_films(catalog, film_ids, exact_links=False))
