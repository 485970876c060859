"""Batch ranked search over a table of requests.

Each query type is rewritten as *clauses*. A clause searches for a text in a set of fields and takes the best field score.

=============  ==========================================  =============================
kind           clauses                                     must match
=============  ==========================================  =============================
term           one, on a keyword field                     that clause
match          one, on a top-level field                   that clause
multi_match    one, on several fields, fuzzy matching      that clause
query_string   one per word, on all top-level fields       any clause
bool           as given, on top-level fields               every clause
nested         as given, on the fields of one person list  every clause, in one person
=============  ==========================================  =============================

Any mix of requests therefore needs one join with the postings and one shuffle. Scoring uses BM25 (Robertson and
Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond", 2009).
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import matching_labels
from cinefold.functions.text import Analyzer
from cinefold.operators import fuzzy
from cinefold.operators.indexing import (
    SearchIndex,
    build_postings,
    idf,
    with_field_totals,
)
from cinefold.operators.pushdown import build_in_filter, collect_pushdown_values
from cinefold.operators.ranking import GROUP_LIMIT_THRESHOLD
from cinefold.schemas import (
    NESTED_FIELDS,
    TEXT_FIELDS,
    TOP_LEVEL_FIELDS,
    TOP_LEVEL_KEYWORDS,
)
from cinefold.sources.scratch import materialize

# BM25 parameters: term frequency saturation (K1) and field length normalization (B).
K1 = 1.2
B = 0.75

DEFAULT_PAGE_SIZE = 10
MAX_BROADCAST_REQUESTS = 100_000


def _build_clauses() -> Column:
    kind = F.col("kind")
    field = F.col("search_field")
    text = F.col("query_text")
    top_level = F.lit(list(TOP_LEVEL_FIELDS))

    def build_clause(
        fields: Column, allowed_fields: Column, query_text: Column
    ) -> Column:
        return F.struct(
            F.array_intersect(fields, allowed_fields).alias("fields"),
            query_text.alias("text"),
        )

    def build_explicit_clauses(allowed_fields: Column) -> Column:
        return F.transform(
            "clauses",
            lambda clause: build_clause(
                F.array(clause["search_field"]), allowed_fields, clause["query_text"]
            ),
        )

    words = F.array_remove(F.split(text, "[ /]"), "")
    person_fields = F.filter(
        F.lit(list(NESTED_FIELDS)),
        lambda name: F.substring_index(name, ".", 1) == field,
    )
    return (
        F.when(
            kind == "term",
            F.array(
                build_clause(F.array(field), F.lit(list(TOP_LEVEL_KEYWORDS)), text)
            ),
        )
        .when(kind == "match", F.array(build_clause(F.array(field), top_level, text)))
        .when(
            kind == "multi_match",
            F.array(build_clause(F.col("search_fields"), top_level, text)),
        )
        .when(
            kind == "query_string",
            F.transform(words, lambda word: build_clause(top_level, top_level, word)),
        )
        .when(kind == "bool", build_explicit_clauses(top_level))
        .when(kind == "nested", build_explicit_clauses(person_fields))
    )


def _extract_query_terms(requests: DataFrame, analyzer: Analyzer) -> DataFrame:
    request_cols = ["request_id", "fuzzy", "required"]
    kind = F.col("kind")
    is_text_field = F.col("field").isin(*TEXT_FIELDS)
    required_matches = F.when(kind == "query_string", 1).otherwise(
        F.size("clause_list")
    )
    terms = F.when(is_text_field, F.col("words")).otherwise(
        F.array_compact(F.array("clause.text"))
    )
    return (
        requests.withColumn("clause_list", _build_clauses())
        .withColumns({"fuzzy": kind == "multi_match", "required": required_matches})
        .select(
            *request_cols,
            F.posexplode_outer("clause_list").alias("clause_no", "clause"),
        )
        .withColumn("words", analyzer.terms("clause.text"))
        .withColumn("field", F.explode("clause.fields"))
        .select(
            *request_cols, "clause_no", "field", F.explode(terms).alias("query_term")
        )
    )


def page_size() -> Column:
    """Return the requested number of hits or facet buckets."""
    return F.greatest(F.coalesce("top_n", F.lit(DEFAULT_PAGE_SIZE)), F.lit(0))


def is_facet() -> Column:
    """Return whether a request is for facet buckets instead of hits."""
    return F.col("kind") == "terms"


def is_match_all() -> Column:
    """Return whether a request matches every document, with a constant score of 1."""
    kind = F.col("kind")
    has_no_clauses = F.zeroifnull(F.array_size("clauses")) == 0
    return kind.isin("match_all", "terms") | ((kind == "bool") & has_no_clauses)


class ResultLimits(NamedTuple):
    """Maximum result sizes across a batch of requests.

    ``scored`` is the largest page size for ranked hits, and ``short`` the largest eligible for group limit pushdown.
    ``unconditional`` is the largest match-all page size, or ``None`` if there are no match-all requests.
    ``buckets`` maps each faceted keyword field to its largest bucket limit.
    """

    scored: int
    short: int
    unconditional: int | None
    buckets: dict[str, int]


def compute_result_limits(requests: DataFrame) -> ResultLimits:
    """Compute the result limits in one pass, so unused branches can be left out of the query plan."""
    size, is_scored = page_size(), ~is_match_all()
    limits = requests.agg(
        F.zeroifnull(F.max(F.when(is_scored, size))),
        F.zeroifnull(F.max(F.when(is_scored & (size < GROUP_LIMIT_THRESHOLD), size))),
        F.max(F.when(is_facet(), 0).when(~is_scored, size)),
        *(
            F.max(F.when(is_facet() & (F.col("search_field") == field), size))
            for field in TOP_LEVEL_KEYWORDS
        ),
    ).first()
    return ResultLimits(
        *limits[:3],
        {field: limit for field, limit in zip(TOP_LEVEL_KEYWORDS, limits[3:]) if limit},
    )


class AnalyzedQueries(NamedTuple):
    """Search requests and their analyzed query terms.

    ``terms`` has a row per request, clause, field and ``query_term``, including duplicates, with the number of clauses
    ``required`` for a hit. A clause without terms, or on a field that its request cannot search, has no row but
    still counts as required. ``fields`` lists the fields in ``terms``, and ``fuzzy_fields`` those with fuzzy matching.
    """

    requests: DataFrame
    terms: DataFrame
    fields: list[str]
    fuzzy_fields: list[str]

    def index_of(
        self,
        documents: DataFrame,
        analyzer: Analyzer,
        fully_indexed_fields: Collection[str] = (),
    ) -> SearchIndex:
        """Build a temporary index limited to these queries. Facets and suggestions need ``fully_indexed_fields``."""
        terms = self.terms.select("field", F.col("query_term").alias("term"))
        return SearchIndex.of_terms(
            documents,
            analyzer,
            terms,
            self.fields,
            {*self.fuzzy_fields, *fully_indexed_fields},
        )


def analyze_requests(requests: DataFrame, analyzer: Analyzer) -> AnalyzedQueries:
    """Analyze the requests once, for reuse across indexes that share the analyzer."""
    terms = materialize(_extract_query_terms(requests, analyzer))
    fields, fuzzy_fields = terms.selectExpr(
        "collect_set(field)", "collect_set(field) FILTER (WHERE fuzzy)"
    ).first()
    return AnalyzedQueries(requests, terms, sorted(fields), sorted(fuzzy_fields))


def _apply_pushdown_filters(
    df: DataFrame, index: SearchIndex, fields: list[str], terms: DataFrame
) -> DataFrame:
    """Push a field filter down to the scan of a stored index, plus a term filter if there are few enough terms."""
    return (
        df.filter(
            build_in_filter("field", fields)
            & build_in_filter("term", collect_pushdown_values(terms, "term"))
        )
        if index.is_stored
        else df
    )


def _compute_term_weights(index: SearchIndex, queries: AnalyzedQueries) -> DataFrame:
    """Resolve each clause to indexed terms and compute the document-independent part of their scores."""
    exact_terms = queries.terms.filter(~F.col("fuzzy")).withColumns(
        {"term": F.col("query_term"), "weight": F.lit(1.0)}
    )
    vocabulary = index.terms.select("field", "term", "df")
    matched_terms = exact_terms.join(
        _apply_pushdown_filters(vocabulary, index, queries.fields, exact_terms),
        ["field", "term"],
    )
    if queries.fuzzy_fields:
        fuzzy_terms = queries.terms.filter("fuzzy")
        expansions = fuzzy.expand_query_terms(
            fuzzy_terms,
            vocabulary.filter(build_in_filter("field", queries.fuzzy_fields)),
        )
        matched_terms = matched_terms.unionByName(
            fuzzy_terms.join(expansions.drop("edits"), fuzzy.QUERY_TERM_KEY)
        )
    return with_field_totals(matched_terms, index.fields).select(
        "request_id",
        "required",
        "clause_no",
        "field",
        "term",
        F.array_position(F.lit(list(TOP_LEVEL_FIELDS)), F.col("field")).alias(
            "field_no"
        ),
        (F.col("weight") * idf(F.col("units"), F.col("df"))).alias("weight"),
        F.when(
            F.col("field").isin(*TEXT_FIELDS), F.col("total_terms") / F.col("units")
        ).alias("avgdl"),
    )


def _get_matching_postings(index: SearchIndex, queries: AnalyzedQueries) -> DataFrame:
    terms = materialize(_compute_term_weights(index, queries))
    return _apply_pushdown_filters(index.postings, index, queries.fields, terms).join(
        terms, ["field", "term"]
    )


def clause_scores(index: SearchIndex, queries: AnalyzedQueries) -> DataFrame:
    """Return the best field ``score`` and the ``matched_fields`` per clause and unit containing any of its terms.

    Rows are partitioned by request and document. This avoids skew even when a request matches everything, and all
    downstream aggregations reuse the partitioning.
    """
    tf = F.col("tf")
    # Keyword fields have no average length, so their score is just the term weight.
    saturation = F.coalesce(
        tf * (K1 + 1) / (tf + K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))),
        F.lit(1.0),
    )
    # A conditional sum per field avoids a second groupBy. Field number 0 is the single field of a nested clause.
    field_scores = [
        F.sum(F.when(F.col("field_no") == field_no, F.col("score")))
        for field_no in range(len(TOP_LEVEL_FIELDS) + 1)
    ]
    matched_fields = matching_labels(
        (name, score.isNotNull())
        for name, score in zip(TOP_LEVEL_FIELDS, field_scores[1:], strict=True)
    )
    group_by = ["request_id", "id", "required", "child", "clause_no"]
    return (
        _get_matching_postings(index, queries)
        .select(*group_by, "field_no", (F.col("weight") * saturation).alias("score"))
        .repartition("request_id", "id")
        .groupBy(*group_by)
        .agg(
            F.greatest(*field_scores).alias("score"),
            F.sort_array(matched_fields).alias("matched_fields"),
        )
    )


def _aggregate_by_hit(
    df: DataFrame, extra_keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    return df.groupBy("request_id", "id", *extra_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def hits(scores: DataFrame) -> DataFrame:
    """Aggregate :func:`clause_scores` into ``(request_id, id, score, matched_units)`` per matching document.

    A unit's score is the sum of its clause scores. A document's score is the mean over its matching units.
    """
    units = _aggregate_by_hit(
        scores, ["required", "child"], score=F.sum("score"), met=F.count("*")
    )
    matching_units = units.filter(F.col("met") >= F.col("required"))
    return _aggregate_by_hit(
        matching_units, [], score=F.avg("score"), matched_units=F.count("*")
    )


def match_all_documents(documents: DataFrame) -> DataFrame:
    """Return ``(id, score)`` for every document, as the hits of a match-all query."""
    return documents.select("id", F.lit(1.0).alias("score"))


def get_match_all_hits(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every document as a hit for each match-all request. Pages and totals are computed without this.

    The result is inherently a cross join. Requests are broadcast if there are at most ``MAX_BROADCAST_REQUESTS``;
    otherwise a shuffle-and-replicate nested loop join runs one task per pair of request and document partitions.
    """
    request_ids = requests.filter(is_match_all()).select("request_id")
    join_strategy = (
        "broadcast"
        if request_ids.count() <= MAX_BROADCAST_REQUESTS
        else "shuffle_replicate_nl"
    )
    return request_ids.hint(join_strategy).crossJoin(match_all_documents(documents))


def find_cross_person_hits(scores: DataFrame) -> DataFrame:
    """Find documents where each clause of a nested request matches some person, and flag if one person matches all."""
    people = _aggregate_by_hit(
        scores, ["required", "child"], met=F.collect_set("clause_no")
    )
    documents = _aggregate_by_hit(
        people.select("*", F.explode("met").alias("clause_no")),
        ["required"],
        clauses_met=F.size(F.collect_set("clause_no")),
        same_person=F.bool_or(F.size("met") == F.col("required")),
        people_involved=F.count_distinct("child"),
    )
    return documents.filter(F.col("clauses_met") == F.col("required")).drop(
        "required", "clauses_met"
    )


def percolate_submissions(
    documents: DataFrame, queries: AnalyzedQueries, analyzer: Analyzer
) -> DataFrame:
    """Run a reverse search, returning the matched query terms per submitted document and request."""
    return (
        build_postings(
            documents, analyzer, queries.fields or ["id"], key=("submission_id", "id")
        )
        .join(queries.terms.withColumnRenamed("query_term", "term"), ["field", "term"])
        .groupBy("request_id", "submission_id", "id")
        .agg(F.sort_array(F.collect_set("term")).alias("matched_terms"))
    )
