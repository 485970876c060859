"""Builders for search requests, producing rows with the same schema as requests read from files.

``top_n`` is the number of hits or buckets to return; ``None`` means 10.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cinefold.schemas import TABLE_SCHEMAS
from cinefold.sources.tables import create_literal_df

Clause = tuple[str, str]


def _build_clause_rows(clauses: Sequence[Clause]) -> list[dict]:
    return [{"search_field": field, "query_text": text} for field, text in clauses]


def match_all(top_n: int | None = None) -> dict:
    """Build a query that matches every document."""
    return {"kind": "match_all", "top_n": top_n}


def term(field: str, value: str, top_n: int | None = None) -> dict:
    """Build a query that matches an exact value in a keyword field."""
    return {"kind": "term", "search_field": field, "query_text": value, "top_n": top_n}


def match(field: str, text: str, top_n: int | None = None) -> dict:
    """Build a query that matches any term of ``text`` in ``field``."""
    return {"kind": "match", "search_field": field, "query_text": text, "top_n": top_n}


def query_string(text: str, top_n: int | None = None) -> dict:
    """Build a query that matches any word of ``text`` in any top-level field. Words are split on spaces and slashes."""
    return {"kind": "query_string", "query_text": text, "top_n": top_n}


def multi_match(text: str, fields: Sequence[str], top_n: int | None = None) -> dict:
    """Build a fuzzy query that matches any term of ``text`` in any of ``fields``."""
    return {
        "kind": "multi_match",
        "query_text": text,
        "search_fields": list(fields),
        "top_n": top_n,
    }


def must(clauses: Sequence[Clause], top_n: int | None = None) -> dict:
    """Build a boolean query that requires every ``(field, text)`` clause to match."""
    return {"kind": "bool", "clauses": _build_clause_rows(clauses), "top_n": top_n}


def nested(
    nested_field: str, clauses: Sequence[Clause], top_n: int | None = None
) -> dict:
    """Build a query that requires the same person in ``nested_field`` to match every ``(field, text)`` clause."""
    return {
        "kind": "nested",
        "search_field": nested_field,
        "clauses": _build_clause_rows(clauses),
        "top_n": top_n,
    }


def terms(field: str, top_n: int | None = None) -> dict:
    """Build a facet request for the most frequent values of a keyword field."""
    return {"kind": "terms", "search_field": field, "top_n": top_n}


def create_requests_df(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of requests, with sequential ``request_id`` values starting at 1."""
    rows = [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests, start=1)
    ]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["search_requests"])
