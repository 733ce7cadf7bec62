"""Tests for the Jaccard similarity join and its helpers, checked against all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from modelyard.llm.components import connected_components
from modelyard.llm.islands import compute_signatures
from modelyard.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from modelyard.llm.metric_join import MetricJoin
from modelyard.llm.voronoi import join_region
from modelyard.sources.tables import literal_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    to_document_rows,
)
from tests.support import assert_same_rows, physical_plan, watching_writes


def find_similar_sets(sets, percent):
    """Return, for each set, the indices of all sets with a Jaccard similarity of at least ``percent`` percent."""
    return [
        [
            i
            for i, other in enumerate(sets)
            if current
            and 100 * (overlap := len(current & other))
            >= percent * (len(current) + len(other) - overlap)
        ]
        for current in sets
    ]


def groups_of(edges):
    """Return the connected components of an edge list."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components |= (
            dict.fromkeys(merged, merged) if merged != components.get(src) else {}
        )
    return set(components.values())


def similarity_clusters(adjacency):
    return groups_of(
        (src, dst)
        for src, neighbors in enumerate(adjacency)
        for dst in [src, *neighbors]
    )


def make_mutated_sets(count):
    """Generate clusters of similar sets of varying sizes by changing a few elements of earlier sets."""
    rng, sets = random.Random(4), []
    while len(sets) < count:
        if not sets or rng.random() < 0.1:
            sets.append(
                set(rng.sample(range(5000), rng.choice([1, 3, 9, 10, 20, 45, 120])))
            )
        else:
            base = sorted(rng.choice(sets[-25:]))
            retained = rng.sample(base, len(base) - rng.randint(0, len(base) // 9))
            sets.append(
                {
                    *retained,
                    *rng.sample(range(5000), rng.randint(0, 1 + len(base) // 15)),
                }
            )
    return sets, [np.array(sorted(elements), np.uint64) for elements in sets]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_a_signature_and_are_joined_in_memory(percent):
    sets, arrays = make_mutated_sets(400)
    adjacency = find_similar_sets(sets, percent)
    for seed in range(3):
        signatures, set_indices = compute_signatures(arrays, percent, seed)
        signatures_by_set = [
            set(signatures[set_indices == i]) for i in range(len(sets))
        ]
        assert all(
            signatures_by_set[i] & signatures_by_set[j]
            for i, neighbors in enumerate(adjacency)
            for j in neighbors
        )

    all_indices = np.arange(len(sets))
    anchors, link_counts = join_region(
        arrays, all_indices + 1, all_indices, all_indices, percent
    )
    assert link_counts.tolist() == [
        sum(neighbors) + len(neighbors) for neighbors in adjacency
    ]
    assert groups_of(enumerate(anchors.tolist())) == similarity_clusters(adjacency)


def test_oversized_region_is_split_without_losing_or_duplicating_links(spark):
    sets, _ = make_mutated_sets(150)
    # Add a cluster with a dense core that pivot partitioning cannot split.
    sets += [
        {*range(6000 + i % 9, 6100), *range(9000 + 9 * i, 9000 + 9 * i + i % 7)}
        for i in range(70)
    ]
    rows = [
        (0, set_id, 2, len(shingles), np.array(sorted(shingles), np.uint64).tobytes())
        for set_id, shingles in enumerate(sets)
    ]
    members = literal_table(
        spark,
        rows,
        "region BIGINT, set_id BIGINT, copies BIGINT, size BIGINT, shingles BINARY",
    )
    join, plans = MetricJoin(90, task_load=12_000), []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        links = join.links(members, join.large_regions(members)).collect()
    sampling_plans = [plan for plan in plans if "row_number" in plan]
    assert len(sampling_plans) > 1 and all(
        re.search("WindowGroupLimit .* Partial", plan) for plan in sampling_plans
    )
    adjacency = find_similar_sets(sets, 90)
    link_counts = defaultdict(int)
    for link in links:
        link_counts[link.set_id] += link.linked
    assert link_counts == {
        set_id: 2 * len(neighbors) for set_id, neighbors in enumerate(adjacency)
    }
    assert groups_of(link[:2] for link in links) == similarity_clusters(adjacency)


def test_connected_components_of_chain_and_star_spanning_many_tasks(spark):
    edges = [
        *((node, node + 1) for node in range(150)),
        *((-1, -leaf) for leaf in range(2, 80)),
        (500, 500),
    ]
    random.Random(1).shuffle(edges)
    edges_df = literal_table(spark, edges, "one BIGINT, other BIGINT")
    assert groups_of(
        connected_components(edges_df, links_per_task=70).collect()
    ) == groups_of(edges)


def mutate_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng.randrange(10**9), 1)
    return " ".join(words)


def make_corpus():
    chain = [prose(1, 120)]
    while len(chain) < 12:
        chain.append(mutate_text(chain[-1], len(chain), 1))
    dense_cluster = [mutate_text(prose(2, 150), seed, seed % 5) for seed in range(60)]
    shared_prefix_texts = [
        f"{prose(3, 60)} {prose(100 + seed, 2 + seed)}" for seed in range(30)
    ]
    threshold_texts = [prose(4, 11), prose(4, 12), prose(5, 10), prose(5, 11)]
    short_texts = [
        "Two words",
        "two\tWORDS",
        "two",
        "two\x00",
        "É",
        "é",
        "la " * 3,
        "la " * 9,
    ]
    texts = [
        *chain[::-1],
        *dense_cluster,
        *shared_prefix_texts,
        *threshold_texts,
        *short_texts,
        mutate_text(LONG_TEXT, 0, 900),
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts), (None, chain[0])]


def brute_force_expected_rows(rows, shingle_size, percent):
    """Yield each input row paired with its expected ``find_near_duplicates`` output."""
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    adjacency = find_similar_sets(shingle_sets, percent)
    for cluster in similarity_clusters(adjacency):
        representative = min(
            cluster, key=lambda i: (rows[i][0] is None, rows[i][0] or 0)
        )
        for i in cluster:
            expected = (
                len(shingle_sets[i]),
                rows[representative][0],
                max(len(adjacency[i]) - 1, 0),
                i == representative,
            )
            yield rows[i], (rows[i][0], *expected)


def test_components_and_link_counts_match_brute_force(spark):
    rows = [row for row in make_corpus() if len(row[1] or "") < 10_000]
    result = find_near_duplicates(documents(spark, rows), 3, 90, task_load=9_000)
    assert_same_rows(
        result.drop("row_key"),
        [expected for _, expected in brute_force_expected_rows(rows, 3, 90)],
    )


def test_keeps_one_full_row_per_component(spark, as_if_large):
    rows = make_corpus()
    deduplicated_rows = [
        row for row, expected in brute_force_expected_rows(rows, 5, 80) if expected[-1]
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        to_document_rows(deduplicated_rows),
    )
