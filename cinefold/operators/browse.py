"""Exact-match lookups, facets and listings that read the documents directly, without an index."""

from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import distinct_values
from cinefold.functions.documents import field_values, is_array_column
from cinefold.operators.indexing import idf, with_field_totals
from cinefold.operators.pushdown import build_in_filter, collect_pushdown_values
from cinefold.operators.ranking import add_row_numbers, top_k
from cinefold.schemas import PERSON_LISTS, SEARCH_FIELDS, TOP_LEVEL_KEYWORDS
from cinefold.sources.scratch import materialize
from cinefold.sources.tables import repartition_if_small


def explode_genres() -> Column:
    """Explode a document's distinct non-null genres into a ``genre`` column."""
    return F.explode(distinct_values("genres")).alias("genre")


def genre_counts(documents: DataFrame) -> DataFrame:
    """Count documents per genre, returning ``(genre, doc_count)``."""
    return (
        documents.select(explode_genres())
        .groupBy("genre")
        .agg(F.count("*").alias("doc_count"))
    )


def keyword_values(documents: DataFrame) -> DataFrame:
    """Return ``(id, field, value_no, value)`` per distinct non-null value of a document's top-level keyword fields."""
    values = [distinct_values(field_values(field)) for field in TOP_LEVEL_KEYWORDS]
    values_by_field = F.map_from_arrays(
        F.lit(list(TOP_LEVEL_KEYWORDS)), F.array(*values)
    )
    fields = documents.select("id", F.explode(values_by_field).alias("field", "values"))
    return fields.select(
        "id", "field", F.posexplode("values").alias("value_no", "value")
    )


def keyword_counts(documents: DataFrame) -> DataFrame:
    """Count documents per keyword value, returning ``(field, value, doc_count)``."""
    return (
        keyword_values(documents)
        .groupBy("field", "value")
        .agg(F.count("*").alias("doc_count"))
    )


def _find_keyword_matches(
    documents: DataFrame, field: str, values: list[str] | None
) -> DataFrame:
    """Return one row per document and ``value`` of its ``field``, filtered to ``values`` if given."""
    column = SEARCH_FIELDS[field].column
    value = (
        F.explode(distinct_values(column)) if is_array_column(column) else F.col(column)
    )
    return documents.select(
        "*", F.lit(field).alias("field"), value.alias("value")
    ).filter(build_in_filter("value", values))


def lookup_by_keyword(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the full documents whose keyword ``search_field`` equals a request's ``query_text``, scored by IDF.

    Small sets of requested ids or titles are pushed down as scan filters, and only requested fields are searched.
    """
    queries = requests.select(
        "request_id",
        F.col("search_field").alias("field"),
        F.col("query_text").alias("value"),
    )
    queries = queries.filter(
        F.col("field").isin(*TOP_LEVEL_KEYWORDS) & F.col("value").isNotNull()
    )
    if (keys := collect_pushdown_values(queries, F.struct("field", "value"))) is None:
        filters = dict.fromkeys(TOP_LEVEL_KEYWORDS)
    else:
        filters = {
            field: [pair.value for pair in pairs]
            for field, pairs in groupby(keys, itemgetter(0))
        } or {"id": []}
    matches = reduce(
        DataFrame.union,
        (
            _find_keyword_matches(documents, field, values)
            for field, values in filters.items()
        ),
    )
    doc_counts = (
        F.count_if(F.exists(field_values(field), F.isnotnull)) for field in filters
    )
    totals = documents.agg(
        F.map_from_arrays(F.lit(list(filters)), F.array(*doc_counts)).alias("by_field")
    )
    totals = totals.select(F.explode("by_field").alias("field", "units"))
    frequencies = with_field_totals(
        matches.groupBy("field", "value").agg(F.count("*").alias("df")), totals
    )
    scored = queries.join(frequencies, ["field", "value"]).withColumn(
        "score", idf(F.col("units"), F.col("df"))
    )
    return matches.join(materialize(scored), ["field", "value"]).select(
        "request_id", *documents.columns, "score"
    )


def genre_breakdown(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the hit count and mean rating per request and genre."""
    return (
        hits.join(documents, "id")
        .select("request_id", explode_genres(), "imdb_rating")
        .groupBy("request_id", "genre")
        .agg(F.count("*").alias("doc_count"), F.avg("imdb_rating").alias("avg_rating"))
    )


def most_credited_by_genre(documents: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` people by document count for each genre and person list."""
    person_ids = [distinct_values(F.col(column)["id"]) for column in PERSON_LISTS]
    ids_by_list = F.map_from_arrays(F.lit(list(PERSON_LISTS)), F.array(*person_ids))
    counts = (
        repartition_if_small(documents, "id")
        .select("genres", F.explode(ids_by_list).alias("list_name", "person_ids"))
        .select(explode_genres(), "list_name", "person_ids")
        .select("genre", "list_name", F.explode("person_ids").alias("person_id"))
        .groupBy("genre", "list_name", "person_id")
        .agg(F.count("*").alias("doc_count"))
    )
    ranked = top_k(
        counts,
        ["genre", "list_name"],
        [F.desc("doc_count"), "person_id"],
        size,
        "bucket_no",
    )
    return ranked.select("genre", "list_name", "bucket_no", "person_id", "doc_count")


def best_rated_by_genre(documents: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` documents by rating for each genre."""
    rated = documents.filter(F.col("imdb_rating").isNotNull()).select(
        explode_genres(), "id", "title", "imdb_rating"
    )
    ranked = top_k(rated, ["genre"], [F.desc("imdb_rating"), "id"], size, "hit_no")
    return ranked.select("genre", "hit_no", "id", "title", "imdb_rating")


def paginate_by_title(documents: DataFrame, page_size: int = 10) -> DataFrame:
    """Assign each document a row number (``place``) and ``page_no``, ordered by exact title with nulls last."""
    numbered = add_row_numbers(
        documents.select("id", "title"), [], [F.asc_nulls_last("title"), "id"], "place"
    )
    return numbered.withColumn("page_no", F.ceil(F.col("place") / page_size))
