"""Text analysis and search indexing queries over the stored documents."""

from pyspark.sql import DataFrame, SparkSession

from cinefold.operators import corpus, indexing
from cinefold.plans.index import POSTINGS, build_index, sync_index
from cinefold.queries.workspace import (
    clone_collection,
    load_documents_and_analyzer,
    create_resumed_sync_job,
)
from cinefold.sources.scratch import materialize, new_scratch_path
from cinefold.sources.tables import read_table, read_tables


def _build_all_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        indexing.build_postings(*load_documents_and_analyzer(spark, data_dir))
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every text field into lowercase tokens."""
    return corpus.tokenize(read_table(spark, data_dir, "movies"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English and Russian stop words from each text value."""
    return corpus.remove_stop_words(*load_documents_and_analyzer(spark, data_dir))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct token to its stemmed search term."""
    return corpus.build_stemmed_vocabulary(
        *load_documents_and_analyzer(spark, data_dir)
    )


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search index and its statistics, and return the postings."""
    documents, stop_words = read_tables(spark, data_dir, "movies", "stop_words")
    return build_index(documents, stop_words, new_scratch_path(spark, "index")).read(
        POSTINGS
    )


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indexed term with its frequencies and ranking weight."""
    return indexing.build_term_dictionary(_build_all_postings(spark, data_dir))


def field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage, vocabulary size and length statistics for each indexed field."""
    return indexing.compute_field_statistics(_build_all_postings(spark, data_dir))


def update_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents, run a sync cycle, update the index and return the changed postings."""
    collection = clone_collection(spark, data_dir)
    index_path = new_scratch_path(spark, "index")
    stop_words = read_table(spark, data_dir, "stop_words")
    sync_index(collection, stop_words, index_path)
    create_resumed_sync_job(spark, data_dir, collection).run_cycle()
    return indexing.diff_postings(*sync_index(collection, stop_words, index_path))
