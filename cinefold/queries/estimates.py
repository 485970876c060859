"""Approximate statistics for tuning and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from cinefold.operators import estimates
from cinefold.queries.workspace import load_documents_and_analyzer
from cinefold.sources.tables import read_table, read_tables


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles, directors, actors and writers per genre."""
    return estimates.estimate_genre_cardinalities(read_table(spark, data_dir, "movies"))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: frequent description tokens that are not already stop words."""
    return estimates.find_frequent_tokens(*load_documents_and_analyzer(spark, data_dir))


def approx_refresh_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of documents that the sync must rebuild for each day's change notices."""
    tables = read_tables(
        spark,
        data_dir,
        "change_notices",
        "film_work",
        "genre_film_work",
        "person_film_work",
    )
    return estimates.estimate_daily_refresh_sizes(*tables)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag percentiles of change notices, per source."""
    return estimates.estimate_lag_percentiles(
        read_table(spark, data_dir, "change_notices")
    )
