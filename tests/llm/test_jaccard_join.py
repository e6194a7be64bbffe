"""Tests for the Chosen Path join and connected components against an all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pytest

from assaynet.llm import queries, tiles
from assaynet.llm.chosen_path import ChosenPathSearch
from assaynet.llm.components import connected_components, find_local_roots
from assaynet.llm.frames import scratch
from assaynet.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_classes,
    jaccard_pairs,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)


def generate_near_duplicate_corpus() -> dict[int, str | None]:
    """Generate exact and near duplicates, an edit chain, a shared passage and borderline pairs."""
    base = generate_text(1, 150)
    chain = [generate_text(2, 100)]
    unique_words = [f"w{i}" for i in range(105)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 500 + step, 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base] * 30,
        *(replace_random_words(base, seed, 1 + seed % 4) for seed in range(70)),
        *chain,
        *(
            f"{generate_text(3, 40)} {generate_text(100 + seed, 30)}"
            for seed in range(40)
        ),
        *(" ".join(unique_words[:size]) for size in (83, 84, 104)),
        generate_text(4, 20_000, 10**6),
        replace_random_words(generate_text(4, 20_000, 10**6), 0, 300),
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def collect_cluster_assignments(df) -> dict:
    return {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in collect_rows_by_key(df).items()
    }


def test_clusters_and_link_counts_are_exact_when_buckets_and_blocks_overflow(spark):
    texts = generate_near_duplicate_corpus()
    search = ChosenPathSearch(brute_force_rows=4, task_rows=20, max_depth=2)
    result = jaccard_classes(documents(spark, texts.items()), search, block_docs=8)
    assert collect_cluster_assignments(result) == brute_force.cluster_near_duplicates(
        texts
    )


@pytest.fixture
def sent_to_tiles(monkeypatch) -> Counter:
    """Count the tiles that each document is replicated to."""
    tile_counts = Counter()
    original_compare = tiles.CandidateVerifier._compare

    def compare_spy(verifier, tile_assignments, *args):
        tile_counts.update({row.id: len(row.met) for row in tile_assignments.collect()})
        return original_compare(verifier, tile_assignments, *args)

    monkeypatch.setattr(tiles.CandidateVerifier, "_compare", compare_spy)
    return tile_counts


def generate_large_cluster(n_edits: int) -> dict[int, str]:
    """Generate 240 near duplicates of a text, a few repeated, plus outliers with the lowest IDs."""
    base = generate_text(1, 300)
    outliers = [
        replace_random_words(base, 1000 + edits, edits) for edits in (11, 8, 6, 5)
    ]
    near_duplicates = [
        replace_random_words(base, seed, 1 + seed % n_edits) for seed in range(240)
    ]
    return dict(enumerate([*outliers, *near_duplicates, *near_duplicates[:5]]))


def test_counts_links_in_dense_cluster_without_comparing_all_pairs(
    spark, sent_to_tiles
):
    texts = generate_large_cluster(n_edits=3)
    result = jaccard_classes(documents(spark, texts.items()), block_docs=8)
    assert collect_cluster_assignments(result) == brute_force.cluster_near_duplicates(
        texts
    )
    assert sent_to_tiles.total() < 4 * len(texts)


def test_clusters_loosely_similar_documents_without_comparing_all_pairs(
    spark, sent_to_tiles
):
    texts = generate_large_cluster(n_edits=5)
    result = jaccard_classes(
        documents(spark, texts.items()), block_docs=8, count_links=False
    )
    expected = {
        doc_id: assignment[0]
        for doc_id, assignment in brute_force.cluster_near_duplicates(texts).items()
    }
    assert dict(result.drop("n_rows").collect()) == expected
    assert sent_to_tiles.total() < 8 * len(texts)


def test_representative_pairs_expand_to_all_similar_pairs(spark):
    texts = generate_near_duplicate_corpus()
    pairs, members = jaccard_pairs(
        documents(spark, texts.items()), ChosenPathSearch(threshold=0.7)
    )
    representatives = dict(members.collect())
    expected = brute_force.find_similar_pairs(texts, 0.7)
    assert all(
        expected[rep_id, doc_id] == 1
        for doc_id, rep_id in representatives.items()
        if rep_id != doc_id
    )
    assert sorted(map(tuple, pairs.collect())) == sorted(
        (a, b, similarity)
        for (a, b), similarity in expected.items()
        if (representatives[a], representatives[b]) == (a, b)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 0, 1)),
        (8, other_text),
        (None, other_text),
        (9, None),
        (10, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "id", "class_id", "n_rows")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        10,
        5,
        8,
        9,
        None,
    ]


def test_empty_input_has_no_clusters(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


def test_single_run_recall_at_threshold_matches_theoretical_bound():
    token_sets = np.random.default_rng(0).integers(0, 2**64, (300, 100), np.uint64)
    n_collisions = 0
    for seed, tokens in enumerate(token_sets):
        search = ChosenPathSearch(recall=0.3, seed=seed)
        sketches, paths = search.embed(
            np.append(tokens[:90], tokens[10:]), np.array([0, 90, 180])
        )
        rows = np.arange(2).repeat(paths.shape[1])
        paths = paths.ravel()
        for _ in range(search.max_depth - 1):
            rows, paths = search.split(sketches, rows, paths)
        n_collisions += len(np.intersect1d(paths[rows == 0], paths[rows == 1])) > 0
    assert search.runs == 1 and n_collisions / 300 == pytest.approx(
        ChosenPathSearch().recall_after(1), abs=0.08
    )
    assert (
        ChosenPathSearch(recall=0.9).runs < ChosenPathSearch().runs
        and ChosenPathSearch(threshold=1).runs == 1
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-100, 100), 90)
    edges = [
        *zip(nodes[:24], nodes[1:25]),
        *((nodes[30], node) for node in nodes[30:]),
        (500, 500),
    ]
    expected = brute_force.lowest_connected([*nodes, 500], edges)
    with scratch(spark, "test") as store:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), store
            ).collect()
        )
    assert roots == {node: root for node, root in expected.items() if node != root}
    local_roots = find_local_roots(700, *(np.array(edges).T + 100)) - 100
    assert all(local_roots[node + 100] == root for node, root in expected.items())


def test_near_duplicates_query_matches_brute_force(spark, lab_tables):
    expected = brute_force.cluster_near_duplicates(
        read_column_by_key(lab_tables, "documents")
    )
    assert (
        collect_cluster_assignments(queries.near_duplicates(spark, lab_tables))
        == expected
    )
