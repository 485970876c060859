"""Unsupervised text mining: term co-occurrence, related terms and topic clustering of films."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import collect_in_order
from cinefold.functions.documents import field_values
from cinefold.functions.text import Analyzer
from cinefold.operators.learning import film_text
from cinefold.operators.ranking import add_row_numbers, top_k
from cinefold.operators.walks import TRANSITIONS_PER_BLOCK, find_top_walk_targets
from cinefold.schemas import TEXT_FIELDS
from cinefold.sources.scratch import ScratchTable, materialize
from cinefold.sources.tables import repartition_by_size, repartition_if_small

NAME_FIELDS = [field for field in TEXT_FIELDS if field not in ("title", "description")]

# Two terms co-occur if they are at most this many positions apart, which keeps the pair count linear in text length.
COOCCURRENCE_WINDOW = 10
# Target number of term occurrences per task when counting co-occurrences.
OCCURRENCES_PER_TASK = 400_000

# An association is significant if it reaches these thresholds for document count, lift and log-likelihood ratio.
# The likelihood ratio threshold corresponds to p = 0.001.
MIN_DOCUMENTS = 3
MIN_LIFT = 2.0
MIN_LIKELIHOOD_RATIO = 10.83

SCORE_DIGITS = 6
# Probabilities that differ by more than this cannot tie after being halved and rounded.
TIE_MARGIN = 3 * 10.0**-SCORE_DIGITS

# A term is thematic if significant associations account for at least this share of its co-occurrences.
MIN_THEMATIC_SHARE = 0.02
# Weight multiplier for thematic terms when comparing documents.
THEMATIC_WEIGHT = 6
SEED_CANDIDATES_PER_TOPIC = 20
# Centroid values for the most frequent terms are sent to every task, up to this many (term, topic) cells.
SHARED_CELLS = 4_000_000


def extract_document_terms(
    documents: DataFrame, analyzer: Analyzer, with_names: bool = False
) -> DataFrame:
    """Return ``(id, passages)``: ordered terms for the combined title and description, and optionally each name list."""
    texts = [
        film_text(),
        *(
            F.array_join(field_values(field), " ")
            for field in NAME_FIELDS
            if with_names
        ),
    ]
    return materialize(
        repartition_if_small(documents, "id").select(
            "id", F.array(*map(analyzer.terms, texts)).alias("passages")
        )
    )


def _is_russian(term: str) -> Column:
    return F.substring(term, 1, 1).between("а", "я")


def _explode_distinct_terms(texts: DataFrame) -> DataFrame:
    """Return ``(id, term)`` for each distinct term in a document."""
    return texts.select(
        "id", F.explode(F.array_distinct(F.flatten("passages"))).alias("term")
    )


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    return (
        _explode_distinct_terms(texts).groupBy("term").agg(F.count("*").alias("films"))
    )


def _count_cooccurrences(texts: DataFrame) -> DataFrame:
    """Return ``(term, related_term, documents)`` per unordered pair, using all occurrences but counting a document once."""

    def build_pairs(terms: Column) -> Column:
        def build_pair_key(left: Column, right: Column) -> Column:
            return F.when(
                left != right,
                F.concat_ws(" ", F.least(left, right), F.greatest(left, right)),
            )

        shifted_arrays = (
            F.slice(terms, distance + 1, F.size(terms))
            for distance in range(1, COOCCURRENCE_WINDOW + 1)
        )
        return F.concat(
            *(F.zip_with(terms, shifted, build_pair_key) for shifted in shifted_arrays)
        )

    occurrence_count = texts.agg(
        F.zeroifnull(F.sum(F.size(F.flatten("passages"))))
    ).first()[0]
    texts = repartition_by_size(texts, occurrence_count, OCCURRENCES_PER_TASK, "id")
    pairs = texts.select(
        F.explode_outer(
            F.array_distinct(F.flatten(F.transform("passages", build_pairs)))
        ).alias("pair")
    )
    pair_counts = pairs.dropna().groupBy("pair").count()
    term_cols = (F.substring_index("pair", " ", side) for side in (1, -1))
    cooccurrences = pair_counts.select(*term_cols, "count").toDF(
        "term", "related_term", "documents"
    )
    return cooccurrences.filter(_is_russian("term") == _is_russian("related_term"))


def find_term_associations(texts: DataFrame) -> DataFrame:
    """Find term pairs that co-occur in multiple ``documents`` with ``lift`` above 1, returned in both directions.

    ``share`` is the pair's fraction of the term's co-occurrences, and ``score`` its log-likelihood ratio (Dunning,
    "Accurate Methods for the Statistics of Surprise and Coincidence", 1993). Expected counts are computed per
    language; otherwise all Russian words would appear related.
    """
    cooccurrences = materialize(_count_cooccurrences(texts))
    symmetric_pairs = cooccurrences.union(
        cooccurrences.select("related_term", "term", "documents")
    )
    term_totals = materialize(
        symmetric_pairs.groupBy("term").agg(
            F.sum("documents").cast("double").alias("total")
        )
    )
    totals_by_language = dict(
        term_totals.groupBy(_is_russian("term")).sum("total").collect()
    )
    language_total = F.when(
        _is_russian("term"), totals_by_language.get(True, 1.0)
    ).otherwise(totals_by_language.get(False, 1.0))
    observed = F.col("documents")
    expected = F.col("total") * F.col("related_total") / language_total
    metrics = {
        "lift": observed / expected,
        "share": observed / F.col("total"),
        "score": 2 * (observed * F.log(observed / expected) - observed + expected),
    }
    return (
        symmetric_pairs.filter(observed > 1)
        .join(term_totals, "term")
        .join(term_totals.toDF("related_term", "related_total"), "related_term")
        .withColumns(metrics)
        .filter((F.col("lift") > 1) & (F.col("score") > 0))
        .select("term", "related_term", "documents", *metrics)
    )


def find_related_terms(
    texts: DataFrame, per_term: int = 10, *, block_steps: int = TRANSITIONS_PER_BLOCK
) -> DataFrame:
    """Build a query expansion thesaurus: the ``per_term`` most related terms for each term, ranked in ``place``.

    Uses a random walk over :func:`find_term_associations`. Transition probabilities are proportional to the association
    score times the fraction of the related term's documents that it would add to a search. ``score`` is the mean of
    the one-step and two-step probabilities of reaching a term, with no pruning of weak paths. ``per_term`` only
    truncates the final lists, and ``block_steps`` controls the amount of data per task without affecting scores.
    """
    doc_frequencies = materialize(_compute_document_frequencies(texts)).toDF(
        "related_term", "films"
    )
    edge_weight = (F.col("score") * (1 - F.col("documents") / F.col("films"))).alias(
        "score"
    )
    edges = (
        find_term_associations(texts)
        .join(doc_frequencies, "related_term")
        .select("term", "related_term", edge_weight)
    )
    edges = materialize(edges.filter(F.col("score") > 0))
    probability = F.col("score") / F.col("all_scores")
    transitions = edges.join(
        materialize(edges.groupBy("term").agg(F.sum("score").alias("all_scores"))),
        "term",
    )
    transitions = transitions.select(
        "term", "related_term", probability.alias("chance")
    )
    score = F.round(F.col("chance") / 2, SCORE_DIGITS)
    candidates = find_top_walk_targets(
        transitions, per_term, TIE_MARGIN, edges.count() // block_steps + 1
    ).withColumn("score", score)
    top_terms = top_k(
        candidates, ["term"], [F.desc("score"), "related_term"], per_term, "place"
    )
    return top_terms.select("term", "place", "related_term", "score")


def _compute_term_weights(texts: DataFrame, significant_pairs: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``films``), significant association ``share`` and boosted IDF ``weight``."""
    thematic_shares = significant_pairs.groupBy("term").agg(
        F.sum("share").alias("share")
    )
    boost = F.when(F.col("share") >= MIN_THEMATIC_SHARE, THEMATIC_WEIGHT).otherwise(1)
    terms = _compute_document_frequencies(texts).join(thematic_shares, "term", "left")
    return terms.withColumn("weight", boost * F.log1p(texts.count() / F.col("films")))


def _build_document_vectors(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Build a sparse vector per non-empty ``document``: term ids (``numbers``) and their weights' L2 norm (``length``)."""
    document_terms = documents.select(
        "document", "copies", F.explode("terms").alias("term")
    ).join(terms, "term")
    norm = F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    return document_terms.groupBy("document", "copies").agg(
        F.collect_list("number").alias("numbers"), norm
    )


def _select_seed_terms(
    vectors: DataFrame, terms: DataFrame, significant_pairs: DataFrame, topics: int
) -> list[str]:
    """Select a seed term per topic that dominates many documents, preferring low overlap with earlier seeds."""
    document_terms = vectors.select(F.explode("numbers").alias("number"), "length")
    presence = document_terms.groupBy("number").agg(
        F.sum(F.pow("length", -2)).alias("presence")
    )
    terms = terms.join(presence, "number").withColumn(
        "strength", F.round(F.pow("weight", 2) * F.col("presence"), 6)
    )
    candidates = terms.orderBy(F.desc("strength"), "term").take(
        SEED_CANDIDATES_PER_TOPIC * topics
    )
    neighbors = {row.term: {row.term} for row in candidates}
    for row in significant_pairs.filter(
        F.col("term").isin(list(neighbors))
        & F.col("related_term").isin(list(neighbors))
    ).collect():
        neighbors[row.term].add(row.related_term)
    seeds, covered = [], set()
    while neighbors and len(seeds) < topics:
        seeds.append(
            min(
                neighbors,
                key=lambda term: round(
                    2 * len(neighbors[term] & covered) / len(neighbors[term])
                ),
            )
        )
        covered |= neighbors.pop(seeds[-1])
    return seeds


def _compute_centroids(
    assignments: DataFrame, terms: DataFrame, sample_weight: Column | int = 1
) -> DataFrame:
    """Sum the normalized document vectors, weighted by ``sample_weight``, into a ``mass`` per ``topic`` and term."""
    document_terms = assignments.select(
        "topic",
        (sample_weight / F.col("length")).alias("presence"),
        F.explode("numbers").alias("number"),
    )
    totals = (
        document_terms.groupBy("topic", "number")
        .agg(F.sum("presence").alias("presence"))
        .join(terms, "number")
    )
    return totals.select(
        "topic", "number", "weight", (F.col("weight") * F.col("presence")).alias("mass")
    )


def _assign_nearest_topics(
    vectors: DataFrame, centroids: DataFrame, topics: int, vocab_size: int
) -> DataFrame:
    """Assign each vector its nearest ``topic`` by cosine similarity, or null if it shares no term with any centroid.

    The most frequent terms use an in-memory lookup in each task. Only the remaining terms are joined to the centroids.
    """
    num_common = min(vocab_size, SHARED_CELLS // topics)
    centroids = centroids.filter(F.col("topic").isNotNull())
    squared_norms = dict(
        centroids.groupBy("topic").agg(F.sum(F.pow("mass", 2))).collect()
    )
    centroid_norms = np.sqrt([squared_norms.get(topic, 1) for topic in range(topics)])
    contributions = centroids.select(
        "topic", "number", (F.col("weight") * F.col("mass")).alias("pull")
    )
    cells = contributions.filter(F.col("number") <= num_common).toArrow()
    # Term ids start at 1, so column 0 stays zero and serves as the placeholder for rare terms.
    lookup_matrix = np.zeros((topics, num_common + 1))
    lookup_matrix[cells["topic"].to_numpy(), cells["number"].to_numpy()] = cells[
        "pull"
    ].to_numpy()

    @F.arrow_udf("int")
    def find_nearest_topic(
        term_ids: pa.Array, vector_norms: pa.Array, rare_dot_products: pa.Array
    ) -> pa.Array:
        row_indices, flat_ids = (
            term_ids.value_parent_indices().to_numpy(),
            term_ids.flatten().to_numpy(),
        )
        flat_ids = np.where(flat_ids <= num_common, flat_ids, 0)
        common_dot_products = np.column_stack(
            [
                np.bincount(row_indices, weights[flat_ids], len(term_ids))
                for weights in lookup_matrix
            ]
        )
        dot_products = (
            common_dot_products
            + rare_dot_products.flatten().to_numpy().reshape(-1, topics)
        )
        similarities = np.where(
            dot_products > 0,
            np.round(
                dot_products / np.outer(vector_norms.to_numpy(), centroid_norms), 9
            ),
            -1,
        )
        return pa.array(
            similarities.argmax(axis=1), pa.int32(), mask=~dot_products.any(axis=1)
        )

    rare_sums = F.array_repeat(F.lit(0.0), topics)
    if num_common < vocab_size:
        rare_terms = vectors.select(
            "document", F.explode("numbers").alias("number")
        ).filter(F.col("number") > num_common)
        topic_sums = (
            F.zeroifnull(F.sum(F.when(F.col("topic") == topic, F.col("pull"))))
            for topic in range(topics)
        )
        document_sums = (
            rare_terms.join(contributions, "number")
            .groupBy("document")
            .agg(F.array(*topic_sums).alias("rare_sums"))
        )
        vectors = vectors.join(document_sums, "document", "left")
        rare_sums = F.coalesce("rare_sums", rare_sums)
    return vectors.withColumn(
        "topic", find_nearest_topic("numbers", "length", rare_sums)
    ).drop("rare_sums")


def cluster_film_topics(
    texts: DataFrame, topics: int = 40, terms_per_topic: int = 8, iterations: int = 6
) -> DataFrame:
    """Return each document's ``topic`` (null if it has no terms) and that topic's highest-weighted ``topic_terms``.

    Uses spherical k-means with one dimension per term and centroids stored in a table. Most words do not discriminate
    between topics, so terms with significant associations (see :func:`find_term_associations`) are boosted and seed
    the topics. A document that shares no term with any centroid defaults to topic 0.
    """
    is_significant = f"documents >= {MIN_DOCUMENTS} AND lift >= {MIN_LIFT} AND score >= {MIN_LIKELIHOOD_RATIO}"
    significant_pairs = materialize(
        find_term_associations(texts).filter(is_significant)
    )
    weights = materialize(_compute_term_weights(texts, significant_pairs))
    terms = materialize(
        add_row_numbers(weights, [], [F.desc("films"), "term"], "number").drop(
            "films", "share"
        )
    )
    document_terms = F.flatten(
        F.collect_list(F.array_distinct(F.flatten("passages")))
    ).alias("terms")
    documents = texts.groupBy("id").agg(document_terms, F.count("*").alias("copies"))
    documents = materialize(
        documents.withColumn("document", F.monotonically_increasing_id())
    )
    vectors = materialize(_build_document_vectors(documents, terms))
    vocab_size = terms.count()

    seeds = F.lit(_select_seed_terms(vectors, terms, significant_pairs, topics)).cast(
        "array<string>"
    )
    topic = (F.array_position(seeds, F.col("term")) - 1).cast("int").alias("topic")
    centroids = ScratchTable(
        terms.select(topic, "number", "weight", F.lit(1.0).alias("mass")).filter(
            "topic >= 0"
        )
    )
    for _ in range(iterations):
        assignments = _assign_nearest_topics(
            vectors, centroids.rows, topics, vocab_size
        )
        previous_centroids = centroids
        centroids = ScratchTable(_compute_centroids(assignments, terms))
        previous_centroids.discard()
    assignments = materialize(
        _assign_nearest_topics(vectors, centroids.rows, topics, vocab_size).fillna(
            {"topic": 0}
        )
    )
    topics_by_id = assignments.join(documents, "document").select("id", "topic")
    has_terms = F.size(F.flatten("passages")) > 0
    film_topics = texts.join(topics_by_id, "id", "left").select(
        "id", F.when(has_terms, F.zeroifnull("topic")).alias("topic")
    )

    order_by = [F.round("mass", 9).desc(), "term"]
    centroid_terms = _compute_centroids(assignments, terms, F.col("copies")).join(
        terms.select("number", "term"), "number"
    )
    top_terms = top_k(centroid_terms, ["topic"], order_by, terms_per_topic, "place")
    # One row per topic, so this is safe to broadcast.
    topic_labels = F.broadcast(
        top_terms.groupBy("topic").agg(
            collect_in_order("place", "term").alias("topic_terms")
        )
    )
    labeled = film_topics.join(topic_labels, "topic", "left")
    return labeled.select(
        "id", "topic", F.coalesce("topic_terms", F.array()).alias("topic_terms")
    )
