"""Tests for ML models: holdout accuracy, data leakage, and recovery of synthetic topics."""

import random
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from cinefold.functions.text import Analyzer
from cinefold.operators import learning, themes
from cinefold.queries import learning as queries
from cinefold.queries.workspace import load_documents_and_analyzer
from cinefold.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    index_by_id,
    create_df,
    collect_records,
    run_sql,
)

THEMES = {
    "sea": "ship harbor storm sail anchor".split(),
    "west": "sheriff ranch outlaw canyon saloon".split(),
    "forest": "лес волк гриб костер охотник".split(),
    "city": "завод вокзал мост проспект фонтан".split(),
}
THEME_TERMS = {
    theme: set(map(Analyzer().term, words)) for theme, words in THEMES.items()
}


def column(rows, name):
    return {film_id: row[name] for film_id, row in index_by_id(rows).items()}


def test_suggested_genres_beat_majority_class_baseline(spark, medium_dir):
    labels_sql = "SELECT film_work_id AS id, list_distinct(list(name)) AS names FROM genre_film_work JOIN genre g"
    labels = column(
        run_sql(medium_dir, f"{labels_sql} ON g.id = genre_id GROUP BY film_work_id"),
        "names",
    )
    rows = [
        row
        for row in collect_records(queries.suggest_genres(spark, medium_dir))
        if row["labelled"]
    ]
    train_counts = Counter(
        name for row in rows if not row["held_out"] for name in labels[row["id"]]
    )
    held_out = [row for row in rows if row["held_out"]]
    baseline = fmean(
        max(train_counts, key=train_counts.get) in labels[row["id"]] for row in held_out
    )
    assert (
        fmean(row["suggested_genre"] in labels[row["id"]] for row in held_out)
        > baseline + 0.25
    )


def test_estimated_ratings_beat_mean_baseline(spark, medium_dir):
    rows = [
        row
        for row in collect_records(queries.estimate_ratings(spark, medium_dir))
        if row["rating"] is not None
    ]
    train_mean = fmean(row["rating"] for row in rows if not row["held_out"])
    model_mse = fmean(
        (row["estimated_rating"] - row["rating"]) ** 2
        for row in rows
        if row["held_out"]
    )
    baseline_mse = fmean(
        (train_mean - row["rating"]) ** 2 for row in rows if row["held_out"]
    )
    assert (model_mse / baseline_mse) ** 0.5 < 0.9


def test_held_out_genres_do_not_leak_into_training(spark, awkward_dir):
    films, genres, links = read_tables(
        spark, awkward_dir, "film_work", "genre", "genre_film_work"
    )
    train_links = links.filter(~F.col("film_work_id").rlike("[012]$"))
    before, after = (
        column(
            learning.suggest_genres(films, genres, df, Analyzer()), "suggested_genre"
        )
        for df in (links, train_links)
    )
    assert before == after
    assert len(before) == films.count() and None not in before.values()


def test_held_out_ratings_do_not_leak_into_training(spark, awkward_dir):
    films, *links = read_tables(
        spark, awkward_dir, "film_work", "genre_film_work", "person_film_work"
    )
    perturbed = films.withColumn(
        "rating", F.when(learning.is_held_out(), 1e6).otherwise(F.col("rating"))
    )
    before, after = (
        column(learning.estimate_ratings(df, *links), "estimated_rating")
        for df in (films, perturbed)
    )
    assert after == pytest.approx(before)
    assert len(before) == films.count() and all(
        0 <= estimate <= 10 for estimate in before.values()
    )


def test_ratings_unchanged_when_few_features_are_broadcast(
    spark, small_dir, monkeypatch, scratch_tables
):
    all_broadcast = column(
        queries.estimate_ratings(spark, small_dir), "estimated_rating"
    )
    monkeypatch.setattr(learning, "MAX_COMMON_TRAITS", 300)
    assert column(
        queries.estimate_ratings(spark, small_dir), "estimated_rating"
    ) == pytest.approx(all_broadcast)
    capped, full = sorted(
        df.filter("is_common").count()
        for df in scratch_tables()
        if "is_common" in df.columns
    )
    assert 0 < capped < 300 < full


@pytest.mark.parametrize(
    ("rating", "estimate"), [(None, None), (6.5, 6.5), (25.0, 10.0)]
)
def test_ratings_with_minimal_training_data(spark, rating, estimate):
    films = create_df(
        spark,
        "film_work",
        [{"id": "f0", "rating": 1.0}, {"id": "f5", "rating": rating}],
    )
    links = create_df(spark, "genre_film_work", []), create_df(
        spark, "person_film_work", []
    )
    assert column(learning.estimate_ratings(films, *links), "estimated_rating") == {
        "f0": estimate,
        "f5": estimate,
    }


@pytest.fixture(scope="module")
def themed_texts(spark):
    """Build a corpus where each themed text mixes three theme words with eight filler words in the same language."""
    rng = random.Random(5)
    documents = [{"id": "no text"}]
    for theme, words in THEMES.items():
        filler = [f"{'word' if words[0].isascii() else 'слово'}{n}" for n in range(60)]
        for i in range(60):
            tokens = rng.sample(words, 3) + rng.sample(filler, 8)
            documents.append(
                {
                    "id": f"{theme} {i}",
                    "description": " ".join(rng.sample(tokens, len(tokens))),
                }
            )
            documents.append(
                {
                    "id": f"plain {theme} {i}",
                    "description": " ".join(rng.sample(filler, 11)),
                }
            )
    return themes.extract_document_terms(
        create_df(spark, "movies", documents), Analyzer()
    )


def test_related_terms_belong_to_same_theme(themed_texts):
    related_terms = defaultdict(set)
    for row in collect_records(themes.find_related_terms(themed_texts, per_term=4)):
        related_terms[row["term"]].add(row["related_term"])
    for terms in THEME_TERMS.values():
        assert all(related_terms[term] == terms - {term} for term in terms)


def test_topics_recover_synthetic_themes(themed_texts):
    rows = index_by_id(themes.cluster_film_topics(themed_texts, topics=8))
    assert rows.pop("no text") == {"id": "no text", "topic": None, "topic_terms": []}
    themed = [
        (THEME_TERMS[film.split()[0]], row["topic_terms"])
        for film, row in rows.items()
        if "plain" not in film
    ]
    assert (
        fmean(
            topic_terms[0] in expected_terms for expected_terms, topic_terms in themed
        )
        > 0.95
    )


def test_topics_unchanged_when_shared_vocabulary_is_small(themed_texts, monkeypatch):
    expected = themes.cluster_film_topics(
        themed_texts, topics=8, iterations=2
    ).toArrow()
    monkeypatch.setattr(themes, "SHARED_CELLS", 8 * 30)
    assert_same_rows(
        themes.cluster_film_topics(themed_texts, topics=8, iterations=2), expected
    )


def test_cooccurrence_includes_repeated_terms_and_excludes_distant_terms(spark):
    text = (
        "lamp "
        + " ".join(f"w{n}" for n in range(30))
        + " lamp keeper"
        + " w0" * 20
        + " harbor"
    )
    corpus = themes.extract_document_terms(
        create_df(spark, "movies", [{"id": film, "title": text} for film in "ab"]),
        Analyzer(),
    )
    doc_counts = {
        row.related_term: row.documents
        for row in themes.find_term_associations(corpus)
        .filter("term = 'keeper'")
        .collect()
    }
    assert doc_counts["lamp"] == 2 and "harbor" not in doc_counts


@pytest.fixture(scope="module")
def stored_texts(spark, medium_dir):
    """Return the analyzed sample documents and their genres, keyed by film ID."""
    documents, analyzer = load_documents_and_analyzer(spark, medium_dir)
    genres = {
        film: set(names or ()) - {None}
        for film, names in column(documents, "genres").items()
    }
    return themes.extract_document_terms(documents, analyzer), genres


@pytest.mark.parametrize("options", [{}, {"block_steps": 5000}])
def test_related_term_scores_include_all_two_hop_paths(stored_texts, options):
    corpus, _ = stored_texts
    doc_freq = Counter(
        term for (terms,) in column(corpus, "passages").values() for term in set(terms)
    )
    weights = defaultdict(Counter)
    for row in collect_records(themes.find_term_associations(corpus)):
        if row["documents"] < doc_freq[row["related_term"]]:
            weights[row["term"]][row["related_term"]] = row["score"] * (
                1 - row["documents"] / doc_freq[row["related_term"]]
            )
    totals = {term: edges.total() for term, edges in weights.items()}
    transitions = {
        term: {other: w / totals[term] for other, w in edges.items()}
        for term, edges in weights.items()
    }

    expected = {}
    for term, edges in transitions.items():
        visit_probs = defaultdict(float, edges)
        for neighbor, first_hop_prob in edges.items():
            for other, second_hop_prob in transitions.get(neighbor, {}).items():
                visit_probs[other] += first_hop_prob * second_hop_prob
        top_terms = sorted(
            (-round(prob / 2, 6), other)
            for other, prob in visit_probs.items()
            if other != term
        )[:10]
        expected |= {
            (term, rank, other): -score
            for rank, (score, other) in enumerate(top_terms, 1)
        }
    rows = themes.find_related_terms(corpus, **options).collect()
    assert len(rows) == len(expected)
    assert {tuple(row[:3]): row.score for row in rows} == pytest.approx(expected)


def test_related_terms_have_stable_ranking_and_correlate_with_genres(stored_texts):
    corpus, genres = stored_texts
    top_ten = themes.find_related_terms(corpus, per_term=10).toArrow()
    assert_same_rows(
        themes.find_related_terms(corpus, per_term=3),
        top_ten.filter(pc.field("place") <= 3),
    )

    term_films = defaultdict(set)
    for film, (terms,) in column(corpus, "passages").items():
        for term in terms:
            term_films[term].add(film)
    frequent_terms = [
        term for term, film_ids in term_films.items() if len(film_ids) >= 10
    ]
    top_related = {
        row["term"]: row["related_term"]
        for row in collect_records(top_ten)
        if row["place"] == 1
    }
    assert fmean(term in top_related for term in frequent_terms) > 0.95

    def genre_agreement(term, other):
        """Return the fraction of film pairs sharing a genre, where one has only `term` and one only `other`."""
        pairs = list(
            product(
                term_films[term] - term_films[other],
                term_films[other] - term_films[term],
            )
        )
        return sum(bool(genres[left] & genres[right]) for left, right in pairs) / max(
            len(pairs), 1
        )

    def compute_lift(terms):
        shuffled = random.Random(1).sample(terms, len(terms))
        baseline = fmean(
            genre_agreement(term, top_related[other])
            for term, other in zip(terms, shuffled, strict=True)
        )
        return (
            fmean(genre_agreement(term, top_related[term]) for term in terms) / baseline
        )

    def has_majority_genre(term):
        return 2 * max(
            Counter(name for film in term_films[term] for name in genres[film]).values()
        ) > len(term_films[term])

    # Most frequent terms are not genre-specific, so genre agreement is only a weak signal for them.
    covered_terms = sorted(top_related.keys() & frequent_terms)
    assert compute_lift(covered_terms) > 1.1
    assert compute_lift(list(filter(has_majority_genre, covered_terms))) > 1.5


def test_sample_topics_have_terms_and_beat_baseline_purity(stored_texts):
    corpus, genres = stored_texts
    genres_by_topic = defaultdict(list)
    for film, row in index_by_id(themes.cluster_film_topics(corpus, topics=30)).items():
        assert bool(row["topic_terms"]) == (row["topic"] is not None)
        genres_by_topic[row["topic"]] += [genres[film]] if genres[film] else []

    def count_top_genre(genre_sets):
        return max(
            Counter(name for names in genre_sets for name in names).values(), default=0
        )

    assert genres_by_topic.keys() - {None} == set(range(30))
    assert sum(map(count_top_genre, genres_by_topic.values())) > 1.5 * count_top_genre(
        genres.values()
    )


def test_every_edge_case_document_gets_one_topic_row(spark, awkward_dir):
    assert (
        index_by_id(queries.film_topics(spark, awkward_dir)).keys()
        == index_by_id(run_sql(awkward_dir, "FROM movies")).keys()
    )
