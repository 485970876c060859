"""Algorithms on the bipartite graph of films and the people credited on them.

All three algorithms use the bipartite edges directly. Projecting to film-to-film or person-to-person edges would be
quadratic in the size of each cast and filmography. Intermediate results are checkpointed to scratch space, so a lost
executor costs only the work since the last checkpoint.
"""

from contextlib import closing

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.operators.components import label_connected_components, relabel_nodes
from cinefold.session import get_shuffle_partitions, clone_session
from cinefold.sources.scratch import ScratchTable, materialize

FILM, PERSON = "film_work_id", "person_id"
# Numeric surrogate keys, which are several times cheaper to shuffle than the ids.
FILM_NO, PERSON_NO = "film_no", "person_no"

# A hub is a node with more than LINKS_PER_TASK edges and more than 1 / MAX_HUBS of all edges.
LINKS_PER_TASK = 200_000
MAX_HUBS = 100_000
LINKS_PER_PARTITION = 2_000_000

CHECKPOINT_INTERVAL = 4


def _build_indexed_pairs(
    credits: DataFrame, film_ids: DataFrame, person_ids: DataFrame
) -> DataFrame:
    def index_ids(ids: DataFrame, id_col: str, index_col: str) -> DataFrame:
        return materialize(
            ids.toDF(id_col)
            .distinct()
            .withColumn(index_col, F.monotonically_increasing_id())
        )

    pairs = credits.join(index_ids(person_ids, PERSON, PERSON_NO), PERSON).join(
        index_ids(film_ids, FILM, FILM_NO), FILM
    )
    return materialize(pairs.select(FILM, PERSON, FILM_NO, PERSON_NO).distinct())


def build_credit_pairs(
    films: DataFrame, people: DataFrame, credits: DataFrame
) -> DataFrame:
    """Materialize the distinct film-person pairs from credits in any role, where both the film and the person exist.

    Each row has the two ids and their surrogate keys, ``FILM_NO`` and ``PERSON_NO``.
    """
    return _build_indexed_pairs(
        credits.select(FILM, PERSON), films.select("id"), people.select("id")
    )


def ensure_node_indices(pairs: DataFrame) -> DataFrame:
    """Return distinct pairs with ``FILM_NO`` and ``PERSON_NO``. A no-op for pairs from :func:`build_credit_pairs`."""
    return (
        pairs
        if FILM_NO in pairs.columns
        else _build_indexed_pairs(pairs, pairs.select(FILM), pairs.select(PERSON))
    )


def find_film_components(films: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the smallest film id and film count of each film's connected component, linking films by shared people."""
    pairs = ensure_node_indices(pairs)
    anchors = materialize(pairs.groupBy(PERSON_NO).agg(F.min(FILM_NO).alias("anchor")))
    labels = label_connected_components(
        pairs.join(anchors, PERSON_NO).select(FILM_NO, "anchor")
    )
    credited_films = relabel_nodes(
        pairs.select(FILM, FILM_NO).distinct().toDF("id", "label"), "label", labels
    )
    # A film without credits has no surrogate key, so its id identifies its singleton component.
    label = F.struct(
        "label", F.when(F.isnull("label"), F.col("id")).alias("alone")
    ).alias("label")
    labelled = materialize(
        films.select("id")
        .dropna()
        .join(credited_films, "id", "left")
        .select("id", label)
    )
    components = labelled.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_films")
    )
    return labelled.join(materialize(components), "label").drop("label")


def compute_shortest_distances(
    sources: DataFrame, people: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute each person's ``distance`` in shared films from the nearest of ``sources``, or null if unreachable.

    A breadth-first search alternates between people and films until the frontier is empty. A level's neighbours can
    only be in the previous or next level, so there is no need to maintain a growing visited set.
    """

    def expand_frontier(
        frontier: DataFrame, previous_frontier: DataFrame, src_col: str, dst_col: str
    ) -> DataFrame:
        neighbours = (
            pairs.join(frontier, src_col, "left_semi").select(dst_col).distinct()
        )
        return neighbours.join(previous_frontier, dst_col, "left_anti")

    levels = [
        ScratchTable(
            sources.select(F.col("id").alias(PERSON), F.lit(0).alias("distance"))
        )
    ]
    films = ScratchTable(
        expand_frontier(levels[0].rows, pairs.select(FILM).limit(0), PERSON, FILM)
    )
    while not films.rows.isEmpty():
        new_people = expand_frontier(films.rows, levels[-1].rows, FILM, PERSON)
        levels.append(
            ScratchTable(new_people.withColumn("distance", F.lit(len(levels))))
        )
        previous_films = films
        films = ScratchTable(expand_frontier(levels[-1].rows, films.rows, PERSON, FILM))
        previous_films.discard()
    films.discard()
    distances = pairs.sparkSession.read.schema(levels[0].rows.schema).parquet(
        *(level.path for level in levels)
    )
    return people.select("id").join(
        distances.withColumnRenamed(PERSON, "id"), "id", "left"
    )


def _prepare_for_iteration(pairs: DataFrame) -> DataFrame:
    """Materialize the pairs' surrogate keys in a session whose shuffle partition count will match the cached edges.

    If the counts differ, Spark reshuffles the edges on every iteration. Each partition emits one partial sum per
    neighbour, so a few large partitions shuffle less data than many small ones.
    """
    spark = pairs.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_partitions = max(pairs.count() // LINKS_PER_PARTITION, min_partitions)
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    return materialize(pairs.select(FILM_NO, PERSON_NO), session)


class _PartitionedEdges:
    """Directed edges, partitioned so that iterations shuffle only scores, never edges.

    Non-hub edges are cached and co-partitioned with the incoming scores. Hub edges would skew their partitions,
    so they keep their file partitioning and the hubs' scores, at most ``MAX_HUBS`` rows, are broadcast.
    """

    def __init__(self, pairs: DataFrame, src_col: str, dst_col: str):
        edges = pairs.select(
            F.col(src_col).alias("node"), F.col(dst_col).alias("taker")
        )
        degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("degree")))
        num_edges, max_degree = degrees.agg(
            F.zeroifnull(F.sum("degree")), F.zeroifnull(F.max("degree"))
        ).first()
        hub_threshold = max(LINKS_PER_TASK, num_edges / MAX_HUBS)
        num_partitions = get_shuffle_partitions(pairs.sparkSession)
        self.has_hubs = max_degree > hub_threshold
        self._all = edges
        self._hubs = degrees.filter(F.col("degree") > hub_threshold)
        if self.has_hubs:
            edges = edges.join(F.broadcast(self._hubs), "node", "left_anti")
        degree = F.count("*").over(Window.partitionBy("node"))
        self._ordinary = (
            edges.repartition(num_partitions, "node")
            .withColumn("degree", degree)
            .persist()
        )
        # Populate the cache eagerly. Otherwise Spark does not know its partitioning and reshuffles it for every join.
        self._ordinary.count()

    def pass_on(self, scores: DataFrame) -> DataFrame:
        """Split each node's ``amount`` equally among its neighbours and sum the contributions per destination."""
        contributions = self._ordinary.join(scores.hint("shuffle_hash"), "node")
        if self.has_hubs:
            hub_scores = scores.join(F.broadcast(self._hubs), "node")
            contributions = contributions.unionByName(
                self._all.join(F.broadcast(hub_scores), "node")
            )
        return (
            contributions.groupBy("taker")
            .agg(F.expr("sum(amount / degree)"))
            .toDF("node", "amount")
        )

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._ordinary.unpersist()


def compute_pagerank(
    pairs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank for a person-to-film-to-person random walk."""
    pairs = ensure_node_indices(pairs)
    people = materialize(
        pairs.groupBy(PERSON, F.col(PERSON_NO).alias("node")).agg(
            F.count("*").alias("degree")
        )
    )
    uniform_score = 1 / max(people.count(), 1)
    damped_score = (1 - damping) * uniform_score + damping * F.col("amount")
    edges = _prepare_for_iteration(pairs)
    scores = people.select("node", F.lit(uniform_score).alias("amount"))
    checkpoint = None
    with (
        closing(_PartitionedEdges(edges, PERSON_NO, FILM_NO)) as to_films,
        closing(_PartitionedEdges(edges, FILM_NO, PERSON_NO)) as to_people,
    ):
        # With hubs, each pass reads its scores twice, doubling the query plan until a checkpoint truncates the lineage.
        checkpoint_interval = (
            1 if to_films.has_hubs or to_people.has_hubs else CHECKPOINT_INTERVAL
        )
        for remaining in reversed(range(iterations)):
            scores = to_people.pass_on(to_films.pass_on(scores)).withColumn(
                "amount", damped_score
            )
            if remaining % checkpoint_interval == 0:
                previous_checkpoint, checkpoint = checkpoint, ScratchTable(scores)
                scores = checkpoint.rows
                if previous_checkpoint:
                    previous_checkpoint.discard()
    return people.join(scores, "node").select(
        F.col(PERSON).alias("id"),
        F.col("degree").alias("films"),
        F.col("amount").alias("score"),
    )
