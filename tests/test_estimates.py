"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import math

import pytest

from cinefold.queries import estimates
from cinefold.queries.sql import load_statement
from tests.support import collect_records, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, key, exact_column):
    estimated, exact = (
        {row.pop(key): row for row in collect_records(rows)}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group][exact_column] == counts[exact_column]
        for column, count in counts.items():
            assert abs(estimated[group][column] - count) <= (
                max(0.05 * count, 2) if count else 0
            )


def test_distinct_counts_per_genre(spark, folder):
    exact_sql = f"""
        SELECT genre, count(*) AS doc_count, count(DISTINCT title) AS titles,
               list_unique(flatten(list([p.id FOR p IN directors]))) AS directors,
               list_unique(flatten(list([p.id FOR p IN actors]))) AS actors,
               list_unique(flatten(list([p.id FOR p IN writers]))) AS writers
        FROM ({load_statement("documents_by_genre")}) GROUP BY genre
    """
    assert_close(
        estimates.approx_field_cardinality(spark, folder),
        run_sql(folder, exact_sql),
        "genre",
        "doc_count",
    )


def test_films_refreshed_per_day(spark, folder):
    exact_sql = f"""
        SELECT make_timestamp(epoch_us(n.received_at))::DATE AS received_date,
               count(DISTINCT notice_id) AS notices, count(DISTINCT film_id) AS films
        FROM change_notices n LEFT JOIN ({load_statement("traced_notices")}) USING (notice_id) GROUP BY ALL
    """
    assert_close(
        estimates.approx_refresh_size(spark, folder),
        run_sql(folder, exact_sql),
        "received_date",
        "notices",
    )


def test_frequent_tokens(spark, folder):
    exact_sql = f"""
        SELECT token, count(*) AS n FROM ({load_statement("tokenize_corpus")})
        WHERE field = 'description' AND token NOT IN (SELECT word FROM stop_words) GROUP BY token
    """
    exact_counts = {
        row["token"]: row["n"] for row in collect_records(run_sql(folder, exact_sql))
    }
    total = sum(exact_counts.values())
    estimated = {
        row["token"]: row
        for row in collect_records(estimates.approx_frequent_tokens(spark, folder))
    }
    assert {
        token for token, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated.keys()
    for token, row in estimated.items():
        assert row["total_tokens"] == total
        assert exact_counts[token] >= 0.001 * total
        assert abs(row["occurrences"] - exact_counts[token]) <= 0.001 * total


def test_lag_percentiles(spark, folder):
    exact_sql = """
        SELECT source, list_sort(list(epoch_us(received_at) - epoch_us(modified))) AS lags
        FROM (SELECT DISTINCT * FROM change_notices WHERE modified IS NOT NULL) GROUP BY source
    """
    lags_by_source = {
        row["source"]: row["lags"]
        for row in collect_records(run_sql(folder, exact_sql))
    }
    rows = collect_records(estimates.approx_lag_percentiles(spark, folder))
    assert sorted((row["source"], row["percentile"]) for row in rows) == [
        (source, percentile)
        for source in sorted(lags_by_source)
        for percentile in (50, 90, 99)
    ]
    for row in rows:
        sorted_lags = lags_by_source[row["source"]]
        quantile = row["percentile"] / 100
        min_rank = max(math.floor((quantile - 0.005) * len(sorted_lags)), 1)
        max_rank = min(
            math.ceil((quantile + 0.005) * len(sorted_lags)), len(sorted_lags)
        )
        assert row["notices"] == len(sorted_lags)
        assert (
            sorted_lags[min_rank - 1] <= row["lag_micros"] <= sorted_lags[max_rank - 1]
        )
