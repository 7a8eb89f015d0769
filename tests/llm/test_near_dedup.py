import random
import uuid
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millwright.llm import bucket_links
from millwright.llm.bucket_links import SimilarityConfig, find_cross_cluster_edges
from millwright.llm.components import connected_components
from millwright.llm.dart_minhash import (
    WeightedSets,
    shingle_counts,
    minhash_signatures,
    jaccard_similarities,
)
from millwright.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from millwright.operators.frames import create_small_df
from millwright.sources.files import write_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)
from tests.support import physical_plan


def shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / max(1, (left | right).total())


def brute_force_clusters(texts):
    """Cluster exact and near duplicates transitively, labelling each text with its cluster's lowest index."""
    counts, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = not counts[a].keys().isdisjoint(counts[b])
        if (texts[a] or "") == (texts[b] or "") or (
            overlap and weighted_jaccard(counts[a], counts[b]) >= 0.8
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_templated_pages(num_pages, values_per_slot):
    """Generate pages from a 400-word template, filling each of its 14 slots with a random value."""
    rng = random.Random(12)
    template = make_random_text(400, 77).split()
    return [
        " ".join(
            f"slot{i}x{rng.randrange(values_per_slot)}" if i % 28 == 14 else word
            for i, word in enumerate(template)
        )
        for _ in range(num_pages)
    ]


def make_weighted_sets(*weights):
    set_ids, element_ids = np.nonzero(matrix := np.array(weights))
    return WeightedSets(
        len(matrix),
        set_ids,
        element_ids.astype(np.uint64),
        matrix[set_ids, element_ids],
    )


@pytest.mark.parametrize("scale", [0.05, 1, 300])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(8)
    left = scale * rng.exponential(size=40)
    right = left * rng.choice([0, 0.5, 1, 1, 1.5], 40)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.equal(
        *minhash_signatures(make_weighted_sets(left, right), 4000)
    ).mean() == pytest.approx(expected, abs=0.025)


def test_signature_is_independent_of_other_sets_in_batch():
    signatures = minhash_signatures(
        make_weighted_sets([0, 0, 0], [1, 0, 0], [5, 9, 700]), 64
    )
    assert not signatures[0].any() and signatures[1:].all()
    assert (signatures[1] == minhash_signatures(make_weighted_sets([1]), 64)[0]).all()


def test_exact_similarity_counts_repeated_shingles():
    texts = [
        "",
        "One two",
        "one  TWO",
        "one two three",
        *(make_random_text(60, seed, 2) for seed in range(6)),
    ]
    pairs = list(combinations(texts, 2))
    similarities = jaccard_similarities(
        *(shingle_counts(pa.array(side), 5) for side in zip(*pairs))
    )
    assert similarities.tolist() == [
        weighted_jaccard(shingles(a), shingles(b)) for a, b in pairs
    ]


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(300, i) for i in range(301, 400)]
        + [(250, 251), (251, 250)]
    )
    components = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), links_per_task=60
    )
    roots = dict(components.table.collect())
    nodes_by_root = {
        root: sorted(node for node in roots if roots[node] == root)
        for root in roots.values()
    }
    assert sorted(nodes_by_root.values()) == [
        list(range(201)),
        [250, 251],
        list(range(300, 400)),
    ]
    assert all(root in nodes for root, nodes in nodes_by_root.items())


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(bands=12, band_rows=1, block_bytes=20_000)],
    ids=str,
)
def test_clusters_match_brute_force(spark, request, likeness, salted):
    if salted:
        request.getfixturevalue("salted_joins")
    edit_chain = [make_random_text(150, 1)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, seed))
    variants = [
        apply_random_edits(make_random_text(120, 2), 1 + seed % 5, seed)
        for seed in range(80)
    ]
    prefixed_texts = [
        f"{make_random_text(100, 3)} {make_random_text(20, 10 + seed)}"
        for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        *edit_chain,
        *variants,
        *prefixed_texts,
        *(text + " more" for text in prefixed_texts[::7]),
        *[edit_chain[5]] * 60,
    ]
    random.Random(9).shuffle(texts)

    cluster_ids = brute_force_clusters(texts)
    rows = collect_sorted_by_id(
        find_near_duplicates(make_documents(spark, texts), likeness=likeness)
    )
    expected = [
        (cluster_id, cluster_ids.count(cluster_id), cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert [
        (row["class_id"], row["class_size"], row["is_first"]) for row in rows
    ] == expected


@pytest.mark.parametrize("short_one_is_stray", [True, False])
def test_bucket_with_shared_template_requires_linear_work(
    spark, tmp_path, monkeypatch, short_one_is_stray
):
    pages = [
        f"{make_random_text(100)} {make_random_text(20 + 30 * (seed > 400), seed)}"
        for seed in range(1, 601)
    ]
    texts = [f"{make_random_text(100)} end", *pages, pages[-1] + " edited"]
    members = [
        (0, node, 800, node, node > 0 or short_one_is_stray)
        for node in range(len(texts))
    ]
    members = create_small_df(
        spark,
        members,
        "bucket bigint, node bigint, bytes int, root bigint, probe boolean",
    )
    original_compare = bucket_links._links_in_tile

    def spy_compare(tile, likeness):
        (tmp_path / f"{tile.num_rows} {uuid.uuid4().hex}").touch()
        return original_compare(tile, likeness)

    monkeypatch.setattr(bucket_links, "_links_in_tile", spy_compare)
    edges_df = find_cross_cluster_edges(
        members,
        make_documents(spark, texts).toDF("node", "text"),
        SimilarityConfig(block_bytes=60_000),
    )
    assert sorted(
        Counter(
            root for _, root in connected_components(edges_df).table.collect()
        ).values()
    ) == [2, 401]
    assert sum(int(path.name.split()[0]) for path in tmp_path.iterdir()) < len(texts)


@pytest.mark.parametrize(("pairs", "prefix_copies"), [(200, 0), (300, 0), (300, 8)])
def test_finds_all_similar_pairs_in_probe_only_bucket_with_multiple_blocks(
    spark, pairs, prefix_copies
):
    texts = [
        f"{make_random_text(60, seed)} {suffix}"
        for seed in range(pairs)
        for suffix in ("one", "two")
    ]
    members = [(0, node, len(text), node, True) for node, text in enumerate(texts)]
    members = create_small_df(
        spark,
        members,
        "bucket bigint, node bigint, bytes int, root bigint, probe boolean",
    )
    edges_df = find_cross_cluster_edges(
        members,
        make_documents(spark, texts).toDF("node", "text"),
        SimilarityConfig(prefix_copies=prefix_copies),
    )
    actual = {tuple(sorted(edge)) for edge in edges_df.collect()}
    assert len(actual) == pairs
    assert actual == {(2 * pair, 2 * pair + 1) for pair in range(pairs)}


def test_templated_page_clusters_match_brute_force(spark):
    pages = make_templated_pages(150, 11)
    texts = [
        *pages,
        *(apply_random_edits(pages[seed % 3], 8, seed) for seed in range(20)),
    ]
    cluster_ids = brute_force_clusters(texts)
    rows = collect_sorted_by_id(
        find_near_duplicates(
            make_documents(spark, texts),
            likeness=SimilarityConfig(block_bytes=60_000, prefix_copies=1),
        )
    )
    assert (
        50 < len(set(cluster_ids)) < 150
        and [row["class_id"] for row in rows] == cluster_ids
    )


def test_templated_pages_are_shuffled_as_features_at_most_once_per_slot(
    spark, tmp_path, monkeypatch
):
    texts = make_templated_pages(2000, 50)
    original_compare = bucket_links._links_among
    members = [(0, node, len(text), node, True) for node, text in enumerate(texts)]
    members = create_small_df(
        spark,
        members,
        "bucket bigint, node bigint, bytes int, root bigint, probe boolean",
    )

    def spy_compare(tile, *args):
        (
            tmp_path / f"{tile.num_rows} {tile.column_names[-1]} {uuid.uuid4().hex}"
        ).touch()
        return original_compare(tile, *args)

    monkeypatch.setattr(bucket_links, "_links_among", spy_compare)
    find_cross_cluster_edges(
        members, make_documents(spark, texts).toDF("node", "text"), SimilarityConfig()
    ).collect()
    row_counts, payload_columns, _ = zip(
        *(path.name.split() for path in tmp_path.iterdir())
    )
    assert set(payload_columns) == {"features"} and sum(
        map(int, row_counts)
    ) <= 14 * len(texts)


@pytest.mark.usefixtures("no_broadcasts")
def test_cluster_ids_are_joined_back_without_shuffling_texts(spark, tmp_path):
    docs = write_parquet(
        make_documents(spark, ["same", "same", "other"]), str(tmp_path)
    )
    plan = physical_plan(find_near_duplicates(docs).select("doc_id", "class_id"))
    assert "SortMergeJoin" in plan and plan.count("sha2(") == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_keeps_one_row_per_cluster(spark):
    words = make_random_text(14).split()
    long_text = make_random_text(40_000, 5)
    at_threshold = [" ".join(words[:9]), " ".join(words[:8])]
    texts = [
        *at_threshold,
        "same",
        "same",
        "same",
        "no key",
        "no key",
        long_text,
        long_text + " end",
        long_text + make_random_text(20_000, 6),
    ]
    deduplicated_rows = collect_sorted_by_id(
        drop_near_duplicates(
            make_documents(spark, texts, [2, 1, 3, 3, None, None, None, 7, 8, 9])
        )
    )
    assert [tuple(row) for row in deduplicated_rows] == [
        (1, texts[1]),
        (3, "same"),
        (7, long_text),
        (9, texts[-1]),
        (None, "no key"),
    ]


@pytest.mark.usefixtures("salted_joins")
def test_skewed_text_is_salted_and_deduplicated(spark):
    docs = make_documents(
        spark, ["same"] * 200 + ["other"], [None, *(i // 2 for i in range(199)), 500]
    )
    deduplicated_df = drop_near_duplicates(docs.withColumn("_salt", docs["text"]))
    assert "pmod(xxhash64(doc_id" in physical_plan(deduplicated_df)
    assert [tuple(row) for row in collect_sorted_by_id(deduplicated_df)] == [
        (0, "same", "same"),
        (500, "other", "other"),
    ]
