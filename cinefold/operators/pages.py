"""Build search responses: the first page of hits, total hit count and facet buckets for each request."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import collect_in_order
from cinefold.operators import search
from cinefold.operators.indexing import SearchIndex
from cinefold.operators.ranking import GROUP_LIMIT_THRESHOLD, top_k
from cinefold.operators.search import (
    ResultLimits,
    is_facet,
    is_match_all,
    compute_result_limits,
    page_size,
)
from cinefold.sources.scratch import materialize

# Round scores to this many decimals for ranking, so floating-point summation order cannot reorder hits.
SCORE_DECIMALS = 6


class SearchResults(NamedTuple):
    """``pages`` is ``(request_id, hit_no, id, score)``; ``totals`` is ``(request_id, total, max_score)``."""

    pages: DataFrame
    totals: DataFrame


def get_first_pages(
    hits: DataFrame, requests: DataFrame, limits: ResultLimits
) -> DataFrame:
    """Return the ``top_n`` highest-scoring hits per request, ranked in ``hit_no``. Ties are broken by ascending id.

    Requests with very large pages are ranked separately, so the rest still benefit from group limit pushdown.
    """
    order_by = [F.floor(F.col("score") * 10**SCORE_DECIMALS + 0.5).desc(), "id"]
    request_hits = hits.select("request_id", "id", "score").join(
        requests.select("request_id", "top_n"), "request_id"
    )
    ranked = top_k(
        request_hits.filter(page_size() <= limits.short),
        ["request_id"],
        order_by,
        limits.short,
        "hit_no",
    )
    if limits.scored > limits.short:
        large_page_hits = request_hits.filter(page_size() > limits.short)
        ranked = ranked.union(
            top_k(large_page_hits, ["request_id"], order_by, limits.scored, "hit_no")
        )
    return ranked.filter(F.col("hit_no") <= page_size()).select(
        "request_id", "hit_no", "id", "score"
    )


def _compute_totals(
    hits: DataFrame, requests: DataFrame, document_count: int
) -> DataFrame:
    scored_totals = hits.groupBy("request_id").agg(
        F.count("*").alias("total"), F.max("score").alias("max_score")
    )
    match_all_requests = requests.filter(is_match_all() & F.lit(document_count > 0))
    return scored_totals.union(
        match_all_requests.select("request_id", F.lit(document_count), F.lit(1.0))
    )


def hit_counts(index: SearchIndex, queries: search.AnalyzedQueries) -> DataFrame:
    """Return ``(request_id, total)`` for every request, without scoring or materializing the hits."""
    totals = _compute_totals(
        search.hits(search.clause_scores(index, queries)),
        queries.requests,
        index.document_count(),
    )
    return (
        queries.requests.join(totals, "request_id", "left")
        .select("request_id", "total")
        .fillna({"total": 0})
    )


def _build_match_all_pages(
    document_ids: DataFrame, requests: DataFrame, max_page_size: int
) -> DataFrame:
    """Build pages for match-all requests. They share one list of the lowest ids, which avoids a cross join."""
    paged_requests = requests.filter(is_match_all() & ~is_facet() & (page_size() > 0))
    hit_no = F.explode(
        F.sequence(F.lit(1), F.least(page_size(), F.lit(max_page_size)))
    ).alias("hit_no")
    pages = paged_requests.select("request_id", hit_no).join(
        top_k(document_ids, [], ["id"], max_page_size, "hit_no"), "hit_no"
    )
    return pages.select("request_id", "hit_no", "id", F.lit(1.0).alias("score"))


def execute_searches(
    index: SearchIndex, queries: search.AnalyzedQueries, limits: ResultLimits
) -> SearchResults:
    """Return pages and totals for any mix of requests. Requests without hits are omitted from both."""
    requests = queries.requests
    hits = materialize(
        search.hits(search.clause_scores(index, queries)).drop("matched_units")
    )
    document_count = 0 if limits.unconditional is None else index.document_count()
    pages = get_first_pages(hits, requests, limits)
    if max_page_size := min(limits.unconditional or 0, document_count):
        pages = pages.union(
            _build_match_all_pages(index.document_ids, requests, max_page_size)
        )
    return SearchResults(pages, _compute_totals(hits, requests, document_count))


def get_top_documents(
    index: SearchIndex, queries: search.AnalyzedQueries, documents: DataFrame
) -> DataFrame:
    """Return the first page of each request as full documents, with the request's ``total``."""
    pages, totals = execute_searches(
        index, queries, compute_result_limits(queries.requests)
    )
    page_hits = materialize(pages.join(totals, "request_id"))
    return page_hits.join(documents, "id").select(
        "request_id", "hit_no", "score", "total", *documents.columns
    )


def get_top_facet_buckets(
    counts: DataFrame, requests: DataFrame, limits: ResultLimits
) -> DataFrame:
    """Return the ``top_n`` largest buckets for each facet request, from ``(field, value, doc_count)`` rows.

    Each field is ranked once, however many requests use it. Fields with very large bucket limits are ranked separately.
    """

    def rank_buckets(below_threshold: bool) -> DataFrame:
        field_limits = {
            field: limit
            for field, limit in limits.buckets.items()
            if (limit < GROUP_LIMIT_THRESHOLD) == below_threshold
        }
        field_counts = counts.filter(F.col("field").isin(list(field_limits)))
        return top_k(
            field_counts,
            ["field"],
            [F.desc("doc_count"), "value"],
            max(field_limits.values(), default=0),
            "bucket_no",
        )

    facets = requests.filter(is_facet()).select(
        "request_id", F.col("search_field").alias("field"), "top_n"
    )
    top_buckets = (
        rank_buckets(True)
        .union(rank_buckets(False))
        .join(facets, "field")
        .filter(F.col("bucket_no") <= page_size())
    )
    return top_buckets.select("request_id", "bucket_no", "value", "doc_count")


def build_responses(
    index: SearchIndex,
    queries: search.AnalyzedQueries,
    limits: ResultLimits | None = None,
) -> DataFrame:
    """Build one row per request: ``kind``, ``total``, ``max_score``, the page's ``hit_ids`` and facet ``buckets``."""
    limits = limits or compute_result_limits(queries.requests)
    keyword_counts = index.terms.select(
        "field", F.col("term").alias("value"), F.col("df").alias("doc_count")
    )
    combined = queries.requests.select("request_id", "kind")
    for result in (
        *execute_searches(index, queries, limits),
        get_top_facet_buckets(keyword_counts, queries.requests, limits),
    ):
        combined = combined.unionByName(result, allowMissingColumns=True)
    return combined.groupBy("request_id").agg(
        F.max("kind").alias("kind"),
        F.zeroifnull(F.max("total")).alias("total"),
        F.max("max_score").alias("max_score"),
        collect_in_order("hit_no", "id").alias("hit_ids"),
        collect_in_order("bucket_no", F.struct("value", "doc_count")).alias("buckets"),
    )


def diff_pages(old_pages: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Compare two sets of pages and label each hit as ``entered``, ``left``, ``moved`` or ``same``."""
    before = old_pages.select("request_id", "id", F.col("hit_no").alias("old_place"))
    after = new_pages.select("request_id", "id", F.col("hit_no").alias("new_place"))
    old_rank = F.col("old_place")
    new_rank = F.col("new_place")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(old_rank == new_rank, "same")
        .otherwise("moved")
    )
    return before.join(after, ["request_id", "id"], "full").withColumn(
        "movement", movement
    )
