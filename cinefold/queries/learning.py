"""Machine learning queries over the catalog and the stored document text."""

from pyspark.sql import DataFrame, SparkSession

from cinefold.functions.text import Analyzer
from cinefold.operators import learning, themes
from cinefold.queries.workspace import load_documents_and_analyzer
from cinefold.sources.tables import read_tables


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every film from its title and description."""
    *tables, stop_words = read_tables(
        spark, data_dir, "film_work", "genre", "genre_film_work", "stop_words"
    )
    return learning.suggest_genres(*tables, Analyzer.from_stop_words(stop_words))


def estimate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every film from genres, credits and text, so that unrated films can be ranked too."""
    return learning.estimate_ratings(
        *read_tables(
            spark, data_dir, "film_work", "genre_film_work", "person_film_work"
        )
    )


def film_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored film's topic and that topic's top terms, as a facet in addition to genres."""
    return themes.cluster_film_topics(
        themes.extract_document_terms(*load_documents_and_analyzer(spark, data_dir))
    )


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to ten terms used in similar contexts to each indexed term, for query expansion."""
    return themes.find_related_terms(
        themes.extract_document_terms(
            *load_documents_and_analyzer(spark, data_dir), with_names=True
        )
    )
