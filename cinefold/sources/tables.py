"""Helpers for reading input tables and validating them against their declared schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, NumericType, StructType, TimestampNTZType

from cinefold.schemas import DOUBLE, INT, LONG, TABLE_SCHEMAS, TIMESTAMP
from cinefold.session import run_concurrently
from cinefold.sources import files

FULL_SPLIT_BYTES = 128 * 1024 * 1024
FILE_COUNT_THRESHOLD = 64


class SchemaError(ValueError):
    """Raised when columns or types do not match the declared schema."""


def _is_same_type(actual: DataType, expected: DataType) -> bool:
    return actual.simpleString() == expected.simpleString()


def validate_schema(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise :class:`SchemaError` unless ``df`` has exactly the columns and types of ``schema``, in any order."""
    actual = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{column} is not declared" for column in actual if column not in schema.names
    ]
    for field in schema:
        if field.name not in actual:
            errors.append(f"{field.name} is missing")
        elif not _is_same_type(actual[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Project and cast a source table to its declared schema, or raise :class:`SchemaError`.

    Extra columns are dropped, narrower numeric types are widened, and timestamps without a time zone are read as UTC.
    """
    schema = TABLE_SCHEMAS[name]
    source_types = {field.name: field.dataType for field in df.schema}
    if df.columns != schema.names:
        df = df.select(*(column for column in schema.names if column in source_types))
    for field in schema:
        source_type = source_types.get(field.name)
        if source_type == field.dataType:
            continue
        if field.dataType == TIMESTAMP and isinstance(source_type, TimestampNTZType):
            df = df.withColumn(
                field.name,
                F.concat(F.col(field.name).cast("string"), F.lit("Z")).cast(TIMESTAMP),
            )
        elif (field.dataType == DOUBLE and isinstance(source_type, NumericType)) or (
            field.dataType == LONG and source_type == INT
        ):
            df = df.withColumn(field.name, F.col(field.name).cast(field.dataType))
    validate_schema(df, schema, name)
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` and conform it to the declared schema of table ``name``.

    The file schema is validated against the declared one, because passing a schema to the Parquet reader would
    silently fill missing columns with nulls.
    """
    return conform_to_schema(spark.read.parquet(path), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a folder of Parquet tables."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a folder of Parquet tables, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame with known size statistics from dictionaries. Missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a micro-batch, or a scan of a few small files, across all cores before expensive per-row work.

    Larger inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism

    def is_underpartitioned() -> bool:
        sizes = files.get_input_file_sizes(df, at_most=FILE_COUNT_THRESHOLD)
        return (
            bool(sizes)
            and sum(sizes) < cores * FULL_SPLIT_BYTES
            and max(sizes) >= 2 * sum(sizes) / cores
        )

    return (
        df.repartition(cores, *key) if df.isStreaming or is_underpartitioned() else df
    )


def repartition_by_size(
    df: DataFrame, size: int, partition_size: int, *key: str
) -> DataFrame:
    """Repartition data of total ``size`` to at most about ``partition_size`` per task, before work that expands it.

    Spark sizes scan partitions by compressed bytes, a poor estimate of how much each task will have to sort or count.
    """
    if size <= partition_size:
        return df
    return df.repartition(
        max(
            size // partition_size + 1, df.sparkSession.sparkContext.defaultParallelism
        ),
        *key,
    )
