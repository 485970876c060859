"""Test near-duplicate groups against an all-pairs comparison, and HyperMinHash against its theoretical properties."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cinefold.llm import hyperminhash, prefix_filter, queries
from cinefold.llm.batches import lengths_to_offsets
from cinefold.llm.near_duplicates import (
    PAIRS_PER_KEY,
    drop_near_duplicates,
    near_duplicate_groups,
    salt_skewed_nodes,
)
from tests.llm.corpus import (
    PROSE,
    collect_multiset,
    documents,
    lowercase_ascii,
    read_table_rows,
    words,
)


def shingles(text):
    tokens = words(lowercase_ascii(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def is_near_duplicate(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def groups(rows):
    sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if labels[left] != labels[right] and is_near_duplicate(sets[left], sets[right]):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    labeled_ids = sorted(
        (
            (doc_id, label)
            for (doc_id, _), label in zip(rows, labels)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_label = {label: doc_id for doc_id, label in labeled_ids}
    return Counter(
        (
            doc_id,
            len(shingle_set),
            min_id_by_label.get(label),
            doc_id == min_id_by_label.get(label),
        )
        for (doc_id, _), shingle_set, label in zip(rows, sets, labels)
    )


def test_groups_match_brute_force(spark, corpus_dir):
    expected = groups(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    assert (
        collect_multiset(queries.near_duplicate_report(spark, corpus_dir)) == expected
    )


def test_groups_chains_ties_and_dense_clusters_near_threshold(spark):
    rng = random.Random(3)

    def make_words(prefix, start, stop):
        return [f"{prefix}{i}" for i in range(start, stop)]

    chain = [make_words("c", start, start + 60) for start in range(0, 240, 6)]
    at_threshold = [
        make_words(prefix, 0, length)
        for prefix, length in zip("ttuuvv", (7, 8, 79, 104, 78, 104))
    ]
    cluster = [
        [f"x{rng.randrange(3)}" if rng.random() < 0.03 else f"w{n}" for n in range(150)]
        for _ in range(200)
    ]
    shared_prefix = [
        make_words("p", 0, 60) + make_words(f"own{i}_", 0, rng.randrange(8, 30))
        for i in range(80)
    ]
    texts = [
        " ".join(tokens) for tokens in (*chain, *at_threshold, *cluster, *shared_prefix)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_multiset(near_duplicate_groups(documents(spark, rows))) == groups(
        rows
    )


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [(2, PROSE), (2, PROSE), (3, f"{PROSE} more"), (None, PROSE)]
    rows = [*duplicates, (2, "other"), (4, None), (5, ""), (None, "alone")]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [rows[0], *rows[4:]]
    )


def test_prefix_filter_finds_all_matches_and_skips_same_group_pairs(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "POSTINGS_PER_BLOCK", 3)
    rng = random.Random(1)
    sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(120)]
    labels = [rng.choice([0, 0, node]) for node in range(len(sets))]
    rows = [
        (node, labels[node], len(shingle_set), sorted(shingle_set))
        for node, shingle_set in enumerate(sets)
    ]
    df = spark.createDataFrame(
        rows, "node long, label long, size long, shingles array<long>"
    )
    candidates = {
        frozenset(pair)
        for pair in prefix_filter.find_cross_group_candidates(
            df, Fraction(3, 4)
        ).collect()
    }
    cross_group = {
        frozenset(pair)
        for pair in combinations(range(len(sets)), 2)
        if labels[pair[0]] != labels[pair[1]]
    }
    assert (
        {
            pair
            for pair in cross_group
            if is_near_duplicate(*(sets[node] for node in pair))
        }
        <= candidates
        < cross_group
    )


def build_sketches(sets):
    hashes = [np.sort(shingle_set) for shingle_set in sets]
    offsets = lengths_to_offsets(list(map(len, hashes)))
    return hyperminhash.compute_registers(
        hyperminhash.ShingleSets(np.concatenate(hashes), offsets)
    )


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_pairs_at_threshold_have_unbiased_estimates_and_share_lsh_band(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(300, size * 8 // 7), dtype=np.uint64
    )
    left = build_sketches(hashes[:, :size])
    right = build_sketches(hashes[:, -size:])
    sizes = np.full(len(hashes), size)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    band_size = hyperminhash.registers_per_band(0.75, 1e-5)
    assert (
        (
            hyperminhash.band_keys(left, band_size)
            == hyperminhash.band_keys(right, band_size)
        )
        .any(axis=1)
        .all()
    )


def test_random_register_collisions_match_expected_count():
    registers = build_sketches(
        np.random.default_rng(0).integers(2**64, size=(400, 2000), dtype=np.uint64)
    )
    observed = (registers[:200, None] == registers[None, 200:]).sum(axis=2).mean()
    assert hyperminhash.expected_collisions(
        np.array([2000]), np.array([2000])
    ) == pytest.approx([observed], rel=0.1)


def test_salting_spreads_skewed_node_across_join_keys(spark):
    nodes = spark.range(20 * PAIRS_PER_KEY).toDF("node")
    pairs, sets = salt_skewed_nodes(
        nodes.selectExpr(f"{10 * PAIRS_PER_KEY}L AS pivot", "node"), nodes
    )
    key_counts = collect_multiset(pairs.select("node", "node_part")) + collect_multiset(
        pairs.select("neighbour", "neighbour_part")
    )
    assert key_counts.total() == 2 * (20 * PAIRS_PER_KEY - 1)
    assert max(key_counts.values()) < 1.5 * PAIRS_PER_KEY
    assert collect_multiset(sets) == dict.fromkeys(key_counts, 1)
