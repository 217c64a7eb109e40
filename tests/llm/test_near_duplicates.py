"""Tests for BagMinHash against weighted Jaccard similarity, and for clustering against an all-pairs comparison."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcrest.llm import near_duplicates
from loadcrest.llm.arrays import mix64, lengths_to_offsets
from loadcrest.llm.bag_minhash import compute_signatures
from loadcrest.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from loadcrest.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows


def signed(bags: list[dict[int, int]], signature_size: int) -> np.ndarray:
    elements = mix64(np.array([element for bag in bags for element in bag], np.uint64))
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_signatures(
        elements,
        weights,
        lengths_to_offsets([len(bag) for bag in bags]),
        signature_size,
    )


def brute_force_classes(texts: dict[int, str]) -> list[tuple[int, int, bool]]:
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\W_]+", text.lower()) or [text]
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    }:
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if clusters[a] != clusters[b] and 5 * overlap >= 4 * (
            bags[a].total() + bags[b].total() - overlap
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


@pytest.mark.parametrize(
    "first, second",
    [
        ({1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 4: 1}),
        ({1: 3}, {1: 7}),
        ({1: 1000, 2: 5, 3: 130}, {1: 600, 2: 90, 4: 17}),
        (
            {n: 1 + n % 5 for n in range(1, 3000)},
            {n: 1 + n % 3 for n in range(500, 3000)},
        ),
        ({1: 2}, {2: 2}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    similarity = (Counter(first) & Counter(second)).total() / (
        Counter(first) | Counter(second)
    ).total()
    sig_a, sig_b = signed([first, second], 20_000)
    assert np.mean(sig_a == sig_b) == pytest.approx(
        similarity, abs=4 * (similarity * (1 - similarity) / 20_000) ** 0.5
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {5: 2, 6: 1, 7: 9}
    assert np.array_equal(
        signed([bag], 160)[0],
        signed([{1: 1}, bag, dict.fromkeys(range(900), 3)], 160)[1],
    )


def test_sample_clusters_match_brute_force(spark, sample_data, sample_texts):
    expected = brute_force_classes(sample_texts)
    assert sum(is_first for *_, is_first in expected) < len(set(sample_texts.values()))
    assert_rows(near_duplicate_documents(spark, sample_data), expected)


def test_small_tiles_find_pairs_that_match_no_bucket_leader(spark):
    rng = random.Random(1)
    passage = generate_words(1, 104)
    texts = [passage, passage + generate_words(2, 25), passage + generate_words(3, 26)]
    for seed in range(10, 50):
        # Near-duplicate pairs that are too dissimilar to match the base passage, the leader of their shared buckets.
        suffix = generate_words(seed, rng.randint(27, 33))
        texts += [
            passage + suffix,
            passage + suffix[: -rng.randint(10, 20)] + generate_words(-seed - 100, 15),
        ]
    source_words = generate_words(4, 400)
    texts += [source_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [generate_words(5, 6) * repeats for repeats in (10, 12, 16, 40)]
    texts = [" ".join(words) for words in texts]
    expected = brute_force_classes(dict(enumerate(texts)))
    assert expected[1:3] == [(1, 0, False), (2, 2, True)]
    assert_rows(
        cluster_near_duplicates(
            documents(spark, texts), Similarity(tile_shingles=6000)
        ),
        expected,
    )


def test_skewed_groups_and_shared_passage_are_clustered_without_tiling(
    spark, monkeypatch
):
    passage = generate_words(1, 100)
    original = generate_words(2, 200)
    texts = [passage + generate_words(n + 10, 30) for n in range(600)]
    texts += [
        [*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]] for n in range(600)
    ] + [original] * 600
    tiled_row_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda df, size: tiled_row_counts.append(df.count())
        or original_tiles(df, size),
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, [" ".join(words) for words in texts])
    )
    assert_rows(clusters_df, [(n, min(n, 600), n <= 600) for n in range(1800)])
    assert tiled_row_counts == [0]


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS))
    distinct = [
        (None, "no id"),
        (None, "another without id"),
        (30, "one id"),
        (30, "two texts"),
        (40, "repeated row"),
    ]
    duplicates = [
        (20, "TWICE, told!"),
        (21, EDGE_CASE_TEXTS[-1] + "and more"),
        (22, "No id."),
        (40, "repeated row"),
    ]
    docs = with_clashing_columns(
        make_dataframe(
            spark, edge_case_rows + distinct + duplicates, "doc_id long, text string"
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for row in edge_case_rows if row[0] not in (1, 12)] + distinct,
    )


def test_clusters_edge_case_rows(spark):
    rows = [
        (3, None),
        (4, ""),
        (None, "no id"),
        (5, "No id."),
        (6, "same"),
        (6, "same"),
        (7, "one id"),
        (7, "two"),
    ]
    expected = [(3, 3), (4, 3), (None, None), (5, None), (6, 6), (6, 6), (7, 7), (7, 7)]
    assert_rows(
        cluster_near_duplicates(
            make_dataframe(spark, rows, "doc_id long, text string")
        ).drop("is_first"),
        expected,
    )


def test_lsh_banding_adapts_to_threshold_and_edit_rate(spark):
    assert Similarity().banding == (32, 5) and Similarity(threshold=0.5).banding == (
        80,
        2,
    )
    originals = [generate_words(n, 200) for n in range(100)]
    edited = [
        [
            f"edit{index}" if index % 20 == 10 else word
            for index, word in enumerate(words)
        ]
        for words in originals
    ]
    docs = documents(spark, [" ".join(words) for words in originals + edited])
    assert_rows(
        cluster_near_duplicates(docs, Similarity.for_edits(0.05)),
        [(n, n % 100, n < 100) for n in range(200)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_clustering_removes_intermediate_data_from_shared_folder(
    spark, empty_shared_folder
):
    words = generate_words(1, 100)
    clusters_df = cluster_near_duplicates(
        documents(spark, [" ".join(words), " ".join(words[1:]), "another text"])
    )
    assert len(list(empty_shared_folder.iterdir())) == 1
    assert_rows(clusters_df, [(0, 0, True), (1, 0, False), (2, 2, True)])
