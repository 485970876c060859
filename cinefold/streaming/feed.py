"""Stream incoming Parquet files from a directory and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from cinefold.schemas import (
    DOUBLE,
    INT,
    LONG,
    REQUIRED_COLUMNS,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
)
from cinefold.sources import files
from cinefold.sources.scratch import materialize, scratch_scope
from cinefold.sources.store import Batch, Store, Transaction

BatchHandler = Callable[[Transaction, DataFrame], None]

# Arbitrary sentinel values, unlikely to occur in real data, that the reader fills in for columns missing from a file.
MISSING_COLUMN_SENTINELS = {
    STRING: "'absent 9b1f6c1e-52d7-4c0b-8a43-7d0e2f6a5c31'",
    INT: "-2018375641",
    LONG: "-8127364509182736451L",
    DOUBLE: "-7.318264509E301D",
    TIMESTAMP: "TIMESTAMP '9731-02-17 03:41:59.265358Z'",
}


def _get_missing_sentinel(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array({_get_missing_sentinel(data_type.elementType)})"
    if isinstance(data_type, StructType):
        return "named_struct({})".format(
            ", ".join(
                f"'{field.name}', {_get_missing_sentinel(field.dataType)}"
                for field in data_type
            )
        )
    return MISSING_COLUMN_SENTINELS[data_type]


def _with_defaults(schema: StructType) -> StructType:
    """Add sentinel column defaults to the schema to distinguish missing columns from null values."""
    defaults = (
        {"EXISTS_DEFAULT": _get_missing_sentinel(field.dataType)} for field in schema
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(schema, defaults)
        ]
    )


def _build_row_validation(table: str) -> Column:
    """Build a predicate that is true for valid rows and raises on a missing column or a null in a required column."""
    missing_column_errors = (
        F.when(
            F.col(field.name) == F.expr(_get_missing_sentinel(field.dataType)),
            f"{field.name} is missing",
        )
        for field in TABLE_SCHEMAS[table]
    )
    error = F.coalesce(
        *missing_column_errors,
        *(
            F.when(F.isnull(name), f"{name} is null")
            for name in REQUIRED_COLUMNS[table]
        ),
    )
    message = F.format_string(f"{table}: %s in %s", error, F.col("_metadata.file_path"))
    return F.when(error.isNull(), True).otherwise(F.raise_error(message))


@dataclass(frozen=True)
class Feed:
    """A streaming file source with its input path, checkpoint location and trigger settings.

    Without a trigger ``interval`` such as ``"1 second"``, the stream processes all available data and stops.
    ``redelivery_window``, such as ``"7 days"``, is how long after its first delivery a row may be redelivered.
    Deduplication state is retained that long, or indefinitely if it is unset. Late rows are kept in both cases.
    """

    path: str
    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int = 10_000
    redelivery_window: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the stream with the schema of ``table``. A malformed file fails the query before its batch commits."""
        path = self.path
        if files.is_file(spark, path):
            # The file source requires a directory or a glob, so wrap a single file name in a glob.
            parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        schema = TABLE_SCHEMAS[table]
        reader = spark.readStream.schema(_with_defaults(schema)).option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        # By default the file source skips files more than a week older than the newest one it has seen.
        stream_df = (
            reader.option("maxFileAge", "36500d")
            .parquet(path)
            .filter(_build_row_validation(table))
        )
        return stream_df.select(
            *(F.coalesce(name).alias(name) for name in schema.names)
        )

    def read_once(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read the stream, deduplicated by ``key``."""
        stream_df = self.read(spark, table)
        if self.redelivery_window is None:
            return stream_df.dropDuplicates([key])
        watermarked_df = stream_df.withColumn(
            "_read_at", F.current_timestamp()
        ).withWatermark("_read_at", self.redelivery_window)
        return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("_read_at")

    def start(
        self, stream_df: DataFrame, store: Store, handler: BatchHandler
    ) -> StreamingQuery:
        """Run ``handler`` on each micro-batch of ``stream_df``, inside a transaction on ``store``.

        The batch ID is committed with its writes, so a batch that Spark replays after a restart is not applied
        twice. For a streaming aggregation, each batch contains only the updated groups.
        """
        spark = store.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId")
                or self.checkpoint,
                batch_id,
            )
            with scratch_scope(spark):
                # Replayed batches must still be computed to advance the streaming state. Reading the batch back in
                # the main session lets the handler use adaptive query execution, which stateful streams disable.
                materialized_df = materialize(batch_df, spark)
                if not store.snapshot().has_applied(batch):
                    with store.transaction(batch) as transaction:
                        handler(transaction, materialized_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
