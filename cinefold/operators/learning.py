"""Models for imputing missing catalog values: genre classification from text, and rating regression.

The models are count tables that are joined to the films, so no vocabulary, cast or label set has to fit in
one process. Films whose ids end in 0, 1 or 2 are held out of training for evaluation.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import Analyzer, tokens
from cinefold.operators.denormalize import join_genres
from cinefold.operators.ranking import top_k
from cinefold.sources.scratch import materialize
from cinefold.sources.tables import repartition_if_small

# A term is associated with a label if they co-occur in at least MIN_FILMS films, and that count is more than
# MIN_Z_SCORE standard deviations above the count expected by chance.
MIN_FILMS = 3
MIN_Z_SCORE = 3.0

# Pseudocounts for additive smoothing, which keeps rare terms and people from dominating.
EVIDENCE_SMOOTHING = 2
RATING_SMOOTHING = 10

RATING_RANGE = (0.0, 10.0)
FEATURE_TYPES = ("genre", "person", "word")
# A feature is common if it has over 1 / MAX_COMMON_TRAITS of all occurrences, which bounds the number of such features.
MAX_COMMON_TRAITS = 500_000


def is_held_out() -> Column:
    """Return whether a film is in the holdout set."""
    return F.substring("id", -1, 1).isin("0", "1", "2")


def film_text() -> Column:
    """Concatenate a film's title and description."""
    return F.concat_ws(" ", "title", "description")


def compute_label_frequencies(train_df: DataFrame) -> DataFrame:
    """Return ``(label, share)``: the fraction of training examples whose ``labels`` contain each label."""
    by_label = train_df.select(F.explode("labels").alias("label")).groupBy("label")
    return materialize(by_label.agg((F.count("*") / train_df.count()).alias("share")))


def compute_term_label_weights(
    train_df: DataFrame, label_priors: DataFrame
) -> DataFrame:
    """Find the terms associated with each label, from training examples with distinct ``terms`` and ``labels``.

    Each row has the co-occurrence count ``films``, the label's prior ``share``, and a ``weight``: the smoothed log
    ratio of observed to expected co-occurrences.
    """
    occurrences = train_df.select(F.explode("terms").alias("term"), "labels")
    term_counts = occurrences.groupBy("term").agg(F.count("*").alias("term_films"))
    observed = F.col("films")
    expected = F.col("term_films") * F.col("share")
    weight = _log_weight(
        (observed + EVIDENCE_SMOOTHING) / (expected + EVIDENCE_SMOOTHING)
    )
    return (
        occurrences.select("term", F.explode("labels").alias("label"))
        .groupBy("term", "label")
        .agg(F.count("*").alias("films"))
        .filter(observed >= MIN_FILMS)
        .join(term_counts, "term")
        .join(label_priors, "label")
        .filter(
            observed - expected > MIN_Z_SCORE * F.sqrt(expected * (1 - F.col("share")))
        )
        .select("term", "label", "films", "share", weight.alias("weight"))
    )


def _log_weight(ratio: Column) -> Column:
    """Return the logarithm in fixed-point thousandths, so that sums of weights are order-independent."""
    return F.rint(1000 * F.log(ratio)).cast("long")


def suggest_genres(
    films: DataFrame, genres: DataFrame, links: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Predict a ``suggested_genre`` for every film from its title and description alone.

    A genre's score is its log prior plus the weights of the film's terms. Falls back to the most frequent genre.
    """
    genre_names = join_genres(links, genres).filter(F.col("name").isNotNull())
    labels = genre_names.groupBy(F.col("film_work_id").alias("id")).agg(
        F.collect_set("name").alias("labels")
    )
    terms = repartition_if_small(films, "id").select(
        "id", F.array_distinct(analyzer.terms(film_text())).alias("terms")
    )
    dataset = materialize(terms.join(labels, "id", "left"))
    is_labelled = F.col("labels").isNotNull()
    train_df = dataset.filter(is_labelled & ~is_held_out())
    label_priors = compute_label_frequencies(train_df)
    default_label, default_prior = label_priors.orderBy(
        F.desc("share"), "label"
    ).first() or (None, 1.0)
    scores = (
        dataset.select("id", F.explode("terms").alias("term"))
        .join(materialize(compute_term_label_weights(train_df, label_priors)), "term")
        .groupBy("id", "label")
        .agg(
            (F.sum("weight") + _log_weight(F.max("share") / default_prior)).alias(
                "lead"
            )
        )
    )
    predictions = top_k(
        scores.filter(F.col("lead") > 0), ["id"], [F.desc("lead"), "label"], 1, "place"
    )
    return dataset.join(predictions, "id", "left").select(
        "id",
        is_labelled.alias("labelled"),
        is_held_out().alias("held_out"),
        F.coalesce("label", F.lit(default_label)).alias("suggested_genre"),
    )


def _extract_features(
    films: DataFrame, genre_links: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return ``(id, kind, trait, deviation)`` for each distinct genre, person and word of each film."""

    def extract_link_features(kind: str, links: DataFrame) -> DataFrame:
        pairs = links.select(
            F.col("film_work_id").alias("id"), F.xxhash64(f"{kind}_id").alias("trait")
        ).distinct()
        return pairs.join(films, "id").select(
            "id", F.lit(kind).alias("kind"), "trait", "deviation"
        )

    word_features = (
        repartition_if_small(films, "id")
        .withColumn("word", F.explode(F.array_distinct(tokens(film_text()))))
        .select(
            "id",
            F.lit("word").alias("kind"),
            F.xxhash64("word").alias("trait"),
            "deviation",
        )
    )
    return word_features.unionByName(
        extract_link_features("genre", genre_links)
    ).unionByName(extract_link_features("person", credits))


def _target_encode_features(features: DataFrame) -> DataFrame:
    """Compute the leave-one-out target encoding of the rating deviation, averaged per film and feature type.

    A film's own rating is excluded to avoid target leakage: a word unique to it would look like a perfect predictor.
    The totals of common features are broadcast, so only rows with rare features are shuffled.
    """
    deviation = F.col("deviation")
    key = ["kind", "trait"]
    is_common = (F.count("*") > features.count() / MAX_COMMON_TRAITS).alias("is_common")
    totals = features.groupBy(*key).agg(
        F.sum(deviation).alias("total"), F.count(deviation).alias("rated"), is_common
    )
    totals = materialize(totals)
    common = F.broadcast(totals.filter("is_common"))
    rare = totals.filter("NOT is_common")
    with_totals = features.join(common, key).unionByName(
        features.join(common, key, "left_anti").join(rare, key)
    )
    leave_one_out_count = F.col("rated") - deviation.isNotNull().cast("int")
    encoding = (F.zeroifnull("total") - F.zeroifnull(deviation)) / (
        leave_one_out_count + RATING_SMOOTHING
    )
    by_film = with_totals.groupBy("id")
    return by_film.agg(
        *(
            F.avg(F.when(F.col("kind") == kind, encoding)).alias(kind)
            for kind in FEATURE_TYPES
        )
    )


def estimate_ratings(
    films: DataFrame, genre_links: DataFrame, credits: DataFrame
) -> DataFrame:
    """Predict each film's ``estimated_rating`` by linear regression on its target-encoded genres, people and words."""
    train_rating = F.when(~is_held_out(), F.col("rating"))
    output_cols = ["id", "rating", is_held_out().alias("held_out")]
    mean_rating = films.agg(F.avg(train_rating)).first()[0]
    if mean_rating is None:
        return films.select(
            *output_cols, F.lit(None).cast("double").alias("estimated_rating")
        )
    films = films.withColumn("deviation", train_rating - mean_rating)
    encoded = _target_encode_features(
        materialize(_extract_features(films, genre_links, credits))
    )
    dataset = materialize(
        films.select("id", "rating", "deviation")
        .join(encoded, "id", "left")
        .fillna(0, FEATURE_TYPES)
    )
    dataset = VectorAssembler(inputCols=FEATURE_TYPES, outputCol="features").transform(
        dataset
    )
    train_df = dataset.filter(F.col("deviation").isNotNull())
    model = LinearRegression(labelCol="deviation", solver="normal", regParam=0.01).fit(
        train_df
    )
    min_rating, max_rating = map(F.lit, RATING_RANGE)
    estimate = F.least(
        F.greatest(mean_rating + F.col("prediction"), min_rating), max_rating
    )
    return model.transform(dataset).select(
        *output_cols, estimate.alias("estimated_rating")
    )
