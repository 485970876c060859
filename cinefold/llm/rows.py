"""Shared helpers for the operators' input DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with intermediate columns. Null text becomes empty."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return documents.select(F.col(id_column).alias("id"), text.alias("text"))


def get_column_type(df: DataFrame, column: str) -> str:
    """Return the column's data type as a schema string."""
    return df.schema[column].dataType.simpleString()


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key from the id and a text hash, so rows with duplicate or null ids are distinguished by text."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return F.concat_ws(":", F.col(id_column).cast("string"), F.hex(F.xxhash64(text)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
