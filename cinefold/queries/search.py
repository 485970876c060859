"""Queries that run the saved search requests against the stored documents.

The data directory has no prebuilt index, so each job first indexes only the terms that its requests look up.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.text import Analyzer
from cinefold.operators import browse, fuzzy, pages, search
from cinefold.operators.indexing import SearchIndex
from cinefold.operators.updates import upsert
from cinefold.plans.answer import build_acceptance_report, answer_requests
from cinefold.plans.index import (
    FIELDS,
    POSTINGS,
    TERMS,
    build_index,
    sync_index,
    open_index,
)
from cinefold.plans.load import load_submissions
from cinefold.plans.sync import detect_changes
from cinefold.queries.sync import build_documents
from cinefold.queries.workspace import (
    clone_collection,
    create_scratch_store,
    create_resumed_sync_job,
    read_watermarks,
    create_table_feed,
)
from cinefold.schemas import TEXT_FIELDS
from cinefold.session import run_concurrently
from cinefold.sources.catalog import FileSource
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.scratch import materialize, new_scratch_path
from cinefold.sources.tables import read_table, read_tables
from cinefold.streaming.catalog import sync_from_edits

HIT_COLUMNS = ("request_id", "id", "score")


class _SearchContext(NamedTuple):
    documents: DataFrame
    analyzer: Analyzer
    queries: search.AnalyzedQueries

    def build_index(self, whole_fields: Collection[str] = ()) -> SearchIndex:
        return self.queries.index_of(self.documents, self.analyzer, whole_fields)

    def clause_scores(self) -> DataFrame:
        return search.clause_scores(self.build_index(), self.queries)

    def hits(self) -> DataFrame:
        return search.hits(self.clause_scores()).select(*HIT_COLUMNS)


def _build_search_context(
    spark: SparkSession, data_dir: str, request_filter: Column | None = None
) -> _SearchContext:
    documents, requests, stop_words = read_tables(
        spark, data_dir, "movies", "search_requests", "stop_words"
    )
    analyzer = Analyzer.from_stop_words(stop_words)
    filtered_requests = (
        requests if request_filter is None else requests.filter(request_filter)
    )
    return _SearchContext(
        documents, analyzer, search.analyze_requests(filtered_requests, analyzer)
    )


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a match-all search, returning every stored document once with score 1."""
    return search.match_all_documents(read_table(spark, data_dir, "movies"))


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full documents that match each ``term`` request exactly on id, genre or title."""
    documents, requests = read_tables(spark, data_dir, "movies", "search_requests")
    return browse.lookup_by_keyword(documents, requests.filter(_is_kind("term")))


def terms_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest facet buckets for each ``terms`` request."""
    documents, requests = read_tables(spark, data_dir, "movies", "search_requests")
    return pages.get_top_facet_buckets(
        browse.keyword_counts(documents),
        requests,
        search.compute_result_limits(requests),
    )


def match_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each ``match`` request, matching any of its terms in a single field."""
    return (
        _build_search_context(spark, data_dir, _is_kind("match"))
        .clause_scores()
        .select(*HIT_COLUMNS)
    )


def search_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each ``query_string`` request, matching any of its tokens in any top-level field."""
    return _build_search_context(spark, data_dir, _is_kind("query_string")).hits()


def fuzzy_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each term of a ``multi_match`` request to its fuzzy matches in the index, with their weights."""
    context = _build_search_context(spark, data_dir, _is_kind("multi_match"))
    query_terms = context.queries.terms.select(
        "request_id", *fuzzy.QUERY_TERM_KEY
    ).distinct()
    expanded = query_terms.join(
        fuzzy.expand_query_terms(query_terms, context.build_index().terms),
        fuzzy.QUERY_TERM_KEY,
    )
    return expanded.select(*query_terms.columns, "term", "edits", "weight")


def multi_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each ``multi_match`` request, using fuzzy matching and best-field scoring."""
    return (
        _build_search_context(spark, data_dir, _is_kind("multi_match"))
        .clause_scores()
        .select(*HIT_COLUMNS, "matched_fields")
    )


def bool_must(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits that match every clause of each ``bool`` request, or all documents if it has no clauses."""
    context = _build_search_context(spark, data_dir, _is_kind("bool"))
    return context.hits().unionByName(
        search.get_match_all_hits(context.documents, context.queries.requests)
    )


def nested_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each ``nested`` request, requiring a single person to match every clause."""
    scores = _build_search_context(spark, data_dir, _is_kind("nested")).clause_scores()
    return search.hits(scores).withColumnRenamed("matched_units", "matched_people")


def cross_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that match every clause of a ``nested`` request, and flag whether one person matches them all."""
    is_multi_clause_nested = _is_kind("nested") & (F.size("clauses") >= 2)
    return search.find_cross_person_hits(
        _build_search_context(spark, data_dir, is_multi_clause_nested).clause_scores()
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed term for each unmatched token in a ``match`` request."""
    context = _build_search_context(
        spark, data_dir, _is_kind("match") & F.col("search_field").isin(*TEXT_FIELDS)
    )
    return fuzzy.suggest_spellings(
        context.queries.terms, context.build_index(context.queries.fields).terms
    )


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and mean rating per genre for each ``match`` request."""
    context = _build_search_context(spark, data_dir, _is_kind("match"))
    return browse.genre_breakdown(context.clause_scores(), context.documents)


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact hit count for each request."""
    context = _build_search_context(spark, data_dir)
    return pages.hit_counts(context.build_index(), context.queries)


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each search as full documents, with the total hit count."""
    context = _build_search_context(spark, data_dir)
    return pages.get_top_documents(
        context.build_index(), context.queries, context.documents
    )


def run_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one response per request of any kind, with its total hit count, top ids and facet buckets."""
    context = _build_search_context(spark, data_dir)
    limits = search.compute_result_limits(context.queries.requests)
    index = context.build_index(whole_fields=limits.buckets)
    return answer_requests(
        index, context.queries, new_scratch_path(spark, "responses"), limits
    ).drop("max_score")


def search_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the next sync cycle would change the first page of results for each ``match`` request."""
    before = _build_search_context(spark, data_dir, _is_kind("match"))
    limits = search.compute_result_limits(before.queries.requests)
    refreshed = detect_changes(
        FileSource(data_dir).read(spark), read_watermarks(spark, data_dir)
    ).documents
    after = before._replace(documents=upsert(before.documents, materialize(refreshed)))

    def search_first_pages(context: _SearchContext) -> DataFrame:
        return pages.get_first_pages(
            context.clause_scores(), context.queries.requests, limits
        )

    return pages.diff_pages(
        *run_concurrently(spark, search_first_pages, [before, after])
    )


def search_live_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all search responses from an incrementally updated index at two stages.

    ``stage`` 1 follows a sync cycle and a load. Stage 2 follows a compaction and then deletes and link edits.
    After each step, the index sync processes only the documents that were written or deleted.
    """
    stop_words, requests, submissions = read_tables(
        spark, data_dir, "stop_words", "search_requests", "raw_documents"
    )
    collection = clone_collection(spark, data_dir)
    index = create_scratch_store(spark, "index")
    queries = search.analyze_requests(requests, Analyzer.from_stop_words(stop_words))
    limits = search.compute_result_limits(requests)

    def update_index() -> None:
        sync_index(collection, stop_words, index.path)

    def run_searches(stage: int) -> DataFrame:
        responses = pages.build_responses(open_index(index.snapshot()), queries, limits)
        return materialize(
            responses.select(F.lit(stage).alias("stage"), "*").drop("kind")
        )

    update_index()
    create_resumed_sync_job(spark, data_dir, collection).run_cycle()
    update_index()
    load_submissions(submissions, collection.path)
    update_index()
    stage_1_responses = run_searches(1)

    collection.compact(DOCUMENTS)
    for table in (POSTINGS, TERMS, FIELDS):
        index.compact(table)
    update_index()
    edits = create_table_feed(spark, data_dir, "catalog_edits")
    sync_from_edits(
        spark, edits, FileSource(data_dir), collection.path
    ).awaitTermination()
    update_index()
    return stage_1_responses.union(run_searches(2))


def acceptance_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and index all documents from the catalog, then run the seven acceptance checks on them."""
    documents = build_documents(spark, data_dir)
    index_snapshot = build_index(
        documents,
        read_table(spark, data_dir, "stop_words"),
        new_scratch_path(spark, "index"),
    )
    return build_acceptance_report(open_index(index_snapshot), documents)
