"""Bulk-load files for a search server, with an action line followed by a document line for each document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.schemas import DOCUMENT, DOCUMENT_COLUMNS, SEARCH_FIELDS
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.files import VersionedOutput

DEFAULT_INDEX_NAME = "movies"
ACTION_PREFIX = '{"index":'
ACTION_METADATA_SCHEMA = "_index STRING, _id STRING"

# Token filters for the server index's analyzer, applied in this order after lowercasing.
SERVER_FILTERS = {
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stemmer": {"type": "stemmer", "language": "english"},
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stemmer": {"type": "stemmer", "language": "russian"},
}
SERVER_ANALYZER = "ru_en"


def build_index_definition() -> dict:
    """Build the create-index request body for the bulk files, with matching fields, strict mappings and analysis."""
    properties = {"imdb_rating": {"type": "float"}}
    for name, field in SEARCH_FIELDS.items():
        mapping = (
            {"type": "text", "analyzer": SERVER_ANALYZER}
            if field.analysed
            else {"type": "keyword"}
        )
        if field.member:
            nested_mapping = properties.setdefault(
                field.column, {"type": "nested", "dynamic": "strict", "properties": {}}
            )
            nested_mapping["properties"][field.member] = mapping
        elif name == field.column:
            properties[name] = mapping
        else:
            properties[field.column]["fields"] = {
                name.removeprefix(f"{field.column}."): mapping
            }
    analyzer = {"tokenizer": "standard", "filter": ["lowercase", *SERVER_FILTERS]}
    return {
        "settings": {
            "analysis": {
                "filter": SERVER_FILTERS,
                "analyzer": {SERVER_ANALYZER: analyzer},
            }
        },
        "mappings": {"dynamic": "strict", "properties": properties},
    }


def build_bulk_actions(
    documents: DataFrame, index_name: str = DEFAULT_INDEX_NAME
) -> DataFrame:
    """Return ``(id, action_line, document_line)`` rows, serializing both lines as JSON and keeping null fields."""
    action_metadata = F.struct(
        F.lit(index_name).alias("_index"), F.col("id").alias("_id")
    )
    return documents.select(
        "id",
        F.to_json(F.struct(action_metadata.alias("index"))).alias("action_line"),
        F.to_json(F.struct(*DOCUMENT_COLUMNS), {"ignoreNullFields": "false"}).alias(
            "document_line"
        ),
    )


def write_bulk_files(
    documents: DataFrame,
    path: str,
    index_name: str = DEFAULT_INDEX_NAME,
    documents_per_file: int = 50_000,
) -> str:
    """Validate the documents, export them as text files and return the output directory under ``path``.

    A successful export becomes current (see :func:`get_current_export_path`); a failure keeps the previous one.
    """
    actions = build_bulk_actions(DOCUMENTS.checked(documents), index_name)
    # Write both lines as one record so that a pair is never split across files.
    line_pairs = actions.select(F.concat_ws("\n", "action_line", "document_line"))
    with VersionedOutput(documents.sparkSession, path).new() as export_dir:
        line_pairs.write.option("maxRecordsPerFile", documents_per_file).text(
            export_dir
        )
    return export_dir


def get_current_export_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest successful export under ``path``, or ``None`` if there is none."""
    return VersionedOutput(spark, path).current()


def read_bulk_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read one row per line pair, with the document columns, ``index_name``, ``action_id`` and ``key_count``.

    JSON escapes newlines, so a newline followed by the action prefix occurs only between pairs.
    Using that as the record delimiter keeps each pair together while large files are still read in parallel.
    """
    lines = F.split("value", "\n")
    # The delimiter consumes the action prefix, so only the first record in each file retains it.
    metadata_json = F.regexp_extract(
        lines[0], rf"(?s)^(?:\Q{ACTION_PREFIX}\E)?(.*)}}$", 1
    )
    parsed_pairs = spark.read.text(export_dir, lineSep="\n" + ACTION_PREFIX).select(
        F.from_json(metadata_json, ACTION_METADATA_SCHEMA).alias("target"),
        F.from_json(lines[1], DOCUMENT).alias("document"),
        F.size(F.json_object_keys(lines[1])).alias("key_count"),
    )
    return parsed_pairs.select(
        "document.*",
        F.col("target._index").alias("index_name"),
        F.col("target._id").alias("action_id"),
        "key_count",
    )
