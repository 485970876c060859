"""Jobs that run batches of search requests and the acceptance searches that validate a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinefold.operators.indexing import SearchIndex
from cinefold.operators.pages import build_responses
from cinefold.operators.search import ResultLimits, AnalyzedQueries, analyze_requests
from cinefold.schemas import DOUBLE, LONG, STRING, struct_of
from cinefold.sources import requests
from cinefold.sources.store import Store, Table

RESPONSES = Table(
    "responses",
    struct_of(
        request_id=LONG,
        kind=STRING,
        total=LONG,
        max_score=DOUBLE,
        hit_ids=ArrayType(STRING),
        buckets=ArrayType(struct_of(value=STRING, doc_count=LONG)),
    ),
    ("request_id",),
)

# Searches used to validate a fresh load, keyed by check name.
ACCEPTANCE_SEARCHES = {
    "all": requests.match_all(),
    "placeholder": requests.query_string("N//A"),
    "fuzzy": requests.multi_match(
        "camp", ["actors_names", "writers_names", "title", "description", "genres"]
    ),
    "actor": requests.nested("actors", [("actors.name", "Dorvath Camp")]),
    "genres": requests.terms("genres", top_n=100),
}


def answer_requests(
    index: SearchIndex,
    queries: AnalyzedQueries,
    target: str,
    limits: ResultLimits | None = None,
) -> DataFrame:
    """Overwrite the responses at ``target`` with one response per request, and return them."""
    store = Store(queries.requests.sparkSession, target)
    return store.commit(
        RESPONSES.replace(build_responses(index, queries, limits))
    ).read(RESPONSES)


def build_acceptance_report(index: SearchIndex, documents: DataFrame) -> DataFrame:
    """Return ``(check_name, total, first_id)`` for the acceptance searches and the writer and director checks."""
    requests_df = requests.create_requests_df(
        documents.sparkSession, ACCEPTANCE_SEARCHES.values()
    )
    search_checks = build_responses(
        index, analyze_requests(requests_df, index.analyzer)
    ).select(
        F.element_at(
            F.lit(list(ACCEPTANCE_SEARCHES)), F.col("request_id").cast("int")
        ).alias("check_name"),
        F.when(F.col("kind") == "terms", F.size("buckets"))
        .otherwise(F.col("total"))
        .alias("total"),
        F.get("hit_ids", 0).alias("first_id"),
    )

    def summarize_matches(check_name: str, condition: Column) -> DataFrame:
        return documents.filter(condition).agg(
            F.lit(check_name).alias("check_name"),
            F.count("*").alias("total"),
            F.min("id").alias("first_id"),
        )

    one_writer = summarize_matches("one_writer", F.size("writers_names") == 1)
    no_director = summarize_matches("no_director", F.size("directors_names") == 0)
    return search_checks.unionByName(one_writer).unionByName(no_director)
