"""Graph queries over film credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators import crews, network
from cinefold.sources.tables import read_tables


def _read_credit_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "film_work", "person", "person_film_work")


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of films linked by shared people. A person update affects at most one component."""
    films, people, credits = _read_credit_tables(spark, data_dir)
    return network.find_film_components(
        films, network.build_credit_pairs(films, people, credits)
    )


def collaboration_distance(
    spark: SparkSession, data_dir: str, full_name: str = "Dorvath Camp"
) -> DataFrame:
    """Compute each person's degrees of separation from the people named ``full_name``."""
    films, people, credits = _read_credit_tables(spark, data_dir)
    seed_people = people.filter(F.col("full_name") == full_name)
    return network.compute_shortest_distances(
        seed_people, people, network.build_credit_pairs(films, people, credits)
    )


def person_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each credited person's PageRank, as a ranking signal for name searches."""
    return network.compute_pagerank(
        network.build_credit_pairs(*_read_credit_tables(spark, data_dir))
    )


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directors and actors who have worked together more than once."""
    return crews.frequent_collaborators(*_read_credit_tables(spark, data_dir))


def similar_films_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films that share at least 60% of their credited people, such as sequels."""
    return crews.find_similar_films(
        network.build_credit_pairs(*_read_credit_tables(spark, data_dir))
    )
