import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from duebook.llm.components import components
from duebook.llm.jaccard_join import (
    build_bitmaps,
    build_link_graph,
    jaccard_join,
    remove_near_duplicates,
)
from tests.llm.support import (
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, values

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def label_connected_components(nodes, links):
    labels = {node: node for node in nodes}
    for link in links:
        lower, higher = sorted(labels[node] for node in link)
        labels = {
            node: lower if label == higher else label for node, label in labels.items()
        }
    return labels


def build_shingle_sets(pairs, width):
    sets = {}
    for doc_id, text in pairs:
        words = [word.translate(ASCII_LOWERCASE_MAP) for word in split_words(text)]
        num_shingles = max(len(words) - width + 1, bool(words))
        sets[doc_id] = {
            tuple(words[start : start + width]) for start in range(num_shingles)
        }
    sets.pop(None, None)
    return sets


def reference_clusters(pairs, percent=75, width=5):
    sets = build_shingle_sets(pairs, width)
    candidates = combinations(filter(sets.get, sets), 2)
    links = [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in label_connected_components(sets, links).items()
    )


def mutate_text(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [f"w{rng.randrange(50)}"] * rng.randint(
            1, 2
        )
    return " ".join(words)


def generate_near_duplicates(rng):
    """Generate chain and star clusters near the threshold, one large cluster, and texts that are mostly boilerplate."""
    texts = []
    for seed in range(12):
        variants = [generate_text(rng.choice([8, 20, 36, 68, 130]), seed)]
        for _ in range(12):
            variants.append(mutate_text(rng, rng.choice(variants), rng.randrange(4)))
        texts += variants
    texts += [
        mutate_text(rng, generate_text(68, seed=50), rng.randrange(4))
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(60, seed=60)} {generate_text(rng.randrange(5, 25), seed)}"
        for seed in range(100, 160)
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("percent", "width", "chunk_weight"), [(75, 5, 2**20), (75, 5, 1500), (40, 3, 4000)]
)
def test_clusters_match_brute_force_and_are_connected_by_valid_links(
    spark, percent, width, chunk_weight
):
    pairs = generate_near_duplicates(random.Random(chunk_weight))
    clusters, links = jaccard_join(
        documents(pairs).repartition(3), percent / 100, width, chunk_weight
    )
    assert values(clusters) == reference_clusters(pairs, percent, width)
    sets = build_shingle_sets(pairs, width)
    actual = values(links)
    assert all(
        jaccard == len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= percent / 100
        for a, b, jaccard in actual
    )
    assert label_connected_components(sets, [link[:2] for link in actual]) == dict(
        values(clusters, "doc_id", "component_id")
    )


@pytest.mark.parametrize(
    ("percent", "width", "chunk_weight"), [(75, 5, 2**17), (40, 3, 9000)]
)
def test_links_and_degrees_match_brute_force(spark, percent, width, chunk_weight):
    texts = [text for _, text in generate_near_duplicates(random.Random(percent))]
    pairs = [
        *make_edge_case_pairs(),
        (101, generate_text(59_000)),
        *enumerate([*texts, *texts[:40], *[texts[0]] * 200, "", None], 200),
    ]
    members, links = build_link_graph(
        with_conflicting_columns(documents(pairs)), percent / 100, width, chunk_weight
    )

    sets = {
        doc_id: frozenset(shingles)
        for doc_id, shingles in sorted(
            build_shingle_sets(pairs, width).items(), reverse=True
        )
    }
    canonical_ids = {shingles: doc_id for doc_id, shingles in sets.items() if shingles}
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(filter(sets.get, sets), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    expected = [
        (a, b, overlap / union)
        for a, b, overlap, union in candidates
        if 100 * overlap >= percent * union
    ]
    degrees = Counter(doc_id for link in expected for doc_id in link[:2])
    assert values(members) == sorted(
        (doc_id, canonical_ids.get(sets[doc_id], doc_id), degrees[doc_id])
        for doc_id in sets
    )
    assert values(links) == sorted(
        link
        for link in expected
        if all(canonical_ids[sets[node]] == node for node in link[:2])
    )


def test_empty_table_has_no_links(spark):
    assert [df.count() for df in build_link_graph(documents([]))] == [0, 0]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f g h",
        "A B\nC d e f g",
        "a b c d e f",
        "É b",
        "é b",
        "é  B",
        "a b c d",
        None,
        " ",
        None,
    ]
    sizes = [4, 3, 2, 1, 1, 1, 1, 0, 0, 0]
    cluster_ids = [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]
    assert values(jaccard_join(documents(texts)).classes) == list(
        zip(range(10), sizes, cluster_ids)
    )


def test_handles_edge_case_rows(spark):
    pairs = [
        *make_edge_case_pairs(),
        (101, generate_text(59_000)),
        (30, "short"),
        (30, generate_text(40, seed=3)),
        (31, generate_text(41, seed=3)),
    ]
    docs = with_conflicting_columns(documents(pairs))
    assert values(jaccard_join(docs).classes) == reference_clusters(pairs)
    assert values(remove_near_duplicates(docs)) == values(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (31, 101)")
    )
    assert jaccard_join(documents([])).classes.count() == 0


def test_bitmaps_never_underestimate_overlap():
    rng = np.random.default_rng(0)
    universe = rng.integers(-(2**63), 2**63 - 1, 80)
    sets = [
        rng.choice(universe, size, replace=False) for size in rng.integers(1, 80, 40)
    ]
    bitmaps = build_bitmaps(
        np.concatenate(sets), np.array([len(hashes) for hashes in sets])
    )
    for a, b in combinations(range(40), 2):
        assert np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum() <= len(
            np.setxor1d(sets[a], sets[b])
        )


@pytest.mark.parametrize("links_per_task", [40, 2**20])
def test_connected_components_match_reference_with_one_or_many_tasks(
    spark, links_per_task
):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    expected = label_connected_components(
        {node for link in links for node in link}, links
    )
    assert (
        dict(components(make_df("a long, b long", links), links_per_task).collect())
        == expected
    )
