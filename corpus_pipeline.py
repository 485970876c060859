"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last
preserve their input columns, regardless of name. The first stage drops null and empty texts, and the second drops
duplicate rows. Rows with a null ID are processed like any other, and empty input gives empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.decontamination import drop_contaminated
from cinefold.llm.near_duplicates import drop_near_duplicates
from cinefold.llm.personal_data import masked_text
from cinefold.llm.quality import drop_low_quality
from cinefold.llm.queries import packed_pieces, read_benchmark, read_documents
from cinefold.llm.rows import unique_column_name
from cinefold.session import build_session
from cinefold.sources.scratch import create_scratch_folder, scratch_scope
from cinefold.sources.tables import repartition_if_small


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for rows whose text changed."""
    masked_col = unique_column_name(docs, "masked")
    column_updates = {"text": F.col(masked_col)}
    if "n_chars" in docs.columns:
        masked_length = F.char_length(masked_col).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(
            F.col(masked_col) != F.col("text"), masked_length
        ).otherwise(F.col("n_chars"))
    return (
        docs.withColumn(masked_col, masked_text("text"))
        .withColumns(column_updates)
        .drop(masked_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its token IDs and its position in a sequence."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch space and read back for the next stage. A stage's
    intermediate tables and scratch input are deleted as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        output_folder = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(
                spark,
                repartition_if_small(docs, "doc_id") if previous_folder else docs,
                sf_dir,
            ).write.parquet(output_folder.path)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.parquet(output_folder.path)
        previous_folder = output_folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
