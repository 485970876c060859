"""Tests for credit graph topologies missing from the sample data: long chains, hubs and dense subgraphs."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from cinefold.operators import crews, network
from cinefold.operators.components import label_connected_components
from cinefold.queries import network as queries
from tests.support import (
    assert_same_rows,
    index_by_id,
    run_reference_query,
    create_df,
    collect_records,
    write_tables,
)


def write_network_tables(folder, credits, source_id="p0"):
    films, people = ({credit[i] for credit in credits} for i in (0, 1))
    return write_tables(
        folder,
        {
            "film_work": [
                {"id": film, "rating": n % 7 or None}
                for n, film in enumerate(sorted(films))
            ],
            "person": [
                {
                    "id": person,
                    "full_name": "Dorvath Camp" if person == source_id else None,
                }
                for person in people
            ],
            "person_film_work": credits,
        },
    )


def make_chain_credits(length, prefix=""):
    return [
        (f"{prefix}f{n}", f"{prefix}p{n + offset}", "actor")
        for n in range(length)
        for offset in (0, 1)
    ]


def make_dense_credits():
    rng = random.Random(3)
    return [
        (f"f{film}", f"p{person}", rng.choice(["actor", "director"]))
        for film in range(80)
        for person in rng.choices(
            range(30),
            weights=[1 / rank**1.5 for rank in range(1, 31)],
            k=rng.randint(1, 20),
        )
    ]


def test_connected_components_of_long_chains_and_hub(spark, tmp_path):
    hub = [(f"hub film {n}", "hub", None) for n in range(500)]
    components = index_by_id(
        queries.credit_components(
            spark,
            write_network_tables(
                tmp_path, make_chain_credits(2000) + make_chain_credits(9, "x") + hub
            ),
        )
    )
    assert {
        (row["component_id"], row["component_films"]) for row in components.values()
    } == {
        ("f0", 2000),
        ("xf0", 9),
        ("hub film 0", 500),
    }


@pytest.mark.parametrize("edges_per_task", [0, 100])
def test_large_graph_contraction_leaves_one_scratch_table(
    spark, scratch_tables, edges_per_task
):
    edges = (
        spark.range(1500)
        .filter("id != 999")
        .selectExpr("if(id < 1000, id, 5000)", "id + 1")
    )
    components = defaultdict(set)
    for node, label in label_connected_components(
        edges.toDF("a", "b"), edges_per_task
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(1000)),
        {*range(1001, 1501), 5000},
    ]
    assert len(scratch_tables()) == 1


def test_iterative_algorithms_drop_unused_scratch_tables(spark, scratch_tables):
    edges = create_df(spark, "person_film_work", make_chain_credits(2)).drop("role")
    network.compute_pagerank(edges, iterations=9)
    assert sum("amount" in df.columns for df in scratch_tables()) == 1
    source_nodes = create_df(spark, "person", [{"id": "p0"}])
    network.compute_shortest_distances(source_nodes, source_nodes, edges)
    assert not any(df.columns == ["film_work_id"] for df in scratch_tables())


def test_shortest_distances_along_chain(spark, tmp_path):
    distances = index_by_id(
        queries.collaboration_distance(
            spark,
            write_network_tables(
                tmp_path, make_chain_credits(14) + make_chain_credits(1, "x")
            ),
        )
    )
    expected = {f"p{n}": n for n in range(15)} | {"xp0": None, "xp1": None}
    assert {person: row["distance"] for person, row in distances.items()} == expected


def test_pagerank_matches_reference_with_many_hubs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(network, "LINKS_PER_TASK", 3)
    folder = write_network_tables(tmp_path, make_dense_credits())
    scores = queries.person_prominence(spark, folder).toArrow()
    assert_same_rows(scores, run_reference_query(folder, "person_prominence"))
    assert sum(scores["score"].to_pylist()) == pytest.approx(1)


def test_collaborators_match_reference_with_dense_credits_and_large_cast(
    spark, tmp_path
):
    large_cast = [
        ("vast", f"p{n}", role) for n in range(300) for role in ("actor", "director")
    ]
    folder = write_network_tables(tmp_path, make_dense_credits() + large_cast)
    assert_same_rows(
        queries.frequent_collaborators(spark, folder),
        run_reference_query(folder, "frequent_collaborators"),
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5)])
def test_similar_films_match_brute_force_jaccard(spark, threshold):
    crew = defaultdict(set)
    for film, person, _ in make_dense_credits():
        crew[film].add(person)
    expected = {
        (a, b): len(crew[a] & crew[b])
        for a, b in combinations(
            sorted(film for film in crew if len(crew[film]) >= 3), 2
        )
        if Fraction(len(crew[a] & crew[b]), len(crew[a] | crew[b])) >= threshold
    }
    edges = (
        create_df(spark, "person_film_work", make_dense_credits())
        .drop("role")
        .distinct()
    )
    actual = collect_records(crews.find_similar_films(edges, threshold))
    assert sorted(
        ((row["film_a"], row["film_b"]), row["shared_people"]) for row in actual
    ) == sorted(expected.items())


def test_block_join_matches_regular_join(spark):
    left = spark.range(60).selectExpr("least(id, 5) AS key", "id AS a")
    right = spark.range(2, 40).selectExpr("least(id, 5) AS key", "id AS b")
    assert_same_rows(
        crews.join_in_blocks(left, right, "key", rows_per_block=4),
        left.join(right, "key"),
    )


def test_large_crew_overlap_uses_block_join(spark, plan_of):
    edges = spark.range(3600).selectExpr(
        "string(id % 3) AS film_work_id", "string(id div 3) AS person_id"
    )
    similar_films = crews.find_similar_films(edges)
    assert "_down" in plan_of(similar_films)
    assert [row.shared_people for row in similar_films.collect()] == [1200] * 3


def test_crew_similarity_uses_numeric_surrogate_keys(spark, tmp_path, scratch_tables):
    folder = write_network_tables(tmp_path, make_dense_credits())
    assert_same_rows(
        queries.similar_films_by_credits(spark, folder),
        run_reference_query(folder, "similar_films_by_credits"),
    )
    (ordered_credits,) = (df for df in scratch_tables() if "_position" in df.columns)
    assert "string" not in dict(ordered_credits.dtypes).values()


def test_components_use_numeric_keys_and_uncredited_films_are_singletons(
    spark, scratch_tables
):
    films = create_df(
        spark, "film_work", [{"id": film} for film in ("f0", "f1", "x", "y")]
    )
    actual = network.find_film_components(
        films, create_df(spark, "person_film_work", make_chain_credits(2)).drop("role")
    )
    assert sorted(map(tuple, actual.collect())) == [
        ("f0", "f0", 2),
        ("f1", "f0", 2),
        ("x", "x", 1),
        ("y", "y", 1),
    ]
    (labels,) = (df for df in scratch_tables() if df.columns == ["node", "label"])
    assert "string" not in dict(labels.dtypes).values()


def test_cached_edges_are_not_reshuffled_with_many_shuffle_partitions(
    spark, configured, monkeypatch, plan_of
):
    configured(
        {
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plans = []
    scratch_table_cls = network.ScratchTable
    monkeypatch.setattr(
        network,
        "ScratchTable",
        lambda df: plans.append(plan_of(df)) or scratch_table_cls(df),
    )
    network.compute_pagerank(
        create_df(spark, "person_film_work", make_chain_credits(5)).drop("role"),
        iterations=2,
    )
    (plan,) = plans
    assert "InMemoryTableScan" in plan
    assert not re.search(
        r"Exchange .*\n(.*(Filter|Project) .*\n)*.*InMemoryTableScan", plan
    )
