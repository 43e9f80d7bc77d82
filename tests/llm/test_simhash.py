"""Test SimHash fingerprints, covering masks and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    assert_keeps_clashing_columns,
    create_documents_df,
    sort_nulls_first,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import create_df, physical_plan, collect_sorted
from voxelgrove.llm.components import connected_components
from voxelgrove.llm.kernels.fingerprints import simhash
from voxelgrove.llm.simhash import (
    SimHashSettings,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return to_signed_int64(
        int(
            "0"
            + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)),
            2,
        )
    )


def reference_clusters(fingerprints, radius: int = 3) -> set[frozenset]:
    clusters = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in clusters[
            left
        ]:
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    return set(clusters.values())


def collect_clusters(components_df) -> set[frozenset]:
    rows = collect_sorted(components_df)
    return {
        frozenset(node for node, node_root in rows if node_root == root)
        for root in {root for _, root in rows}
    }


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a B",
        "a b c",
        "a b c d",
        "É é x\x1fy\x0bz",
        "x " * 50,
        "a" + " " * 3_000_000 + "b",
    ],
    ids=range(9),
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


def test_shingles_span_block_boundaries_in_long_text():
    text = " ".join(word * 30_000 for word in words(random.Random(1), 25))
    assert simhash(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_pairs_within_hamming_radius(radius):
    for fixed_mask in (0, covering_masks(radius)[-1]):
        masks = covering_masks(radius, fixed_mask)
        for bits in combinations(
            [1 << bit for bit in range(64) if not fixed_mask >> bit & 1], radius
        ):
            assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(), SimHashSettings(max_bucket=40), SimHashSettings(3, 1, 4)],
)
def test_clusters_match_reference_with_skewed_buckets(spark, settings):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)] + [2**64 - 1] * 30
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(500)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    edges_df = link_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint bigint"), settings
    )
    expected = {
        cluster
        for cluster in reference_clusters(fingerprints, settings.radius)
        if len(cluster) > 1
    }
    assert collect_clusters(connected_components(edges_df)) == expected


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [
        *((node, node + 1) for node in range(300)),
        *((-1, -node) for node in range(2, 200)),
    ]
    actual = collect_clusters(
        connected_components(create_df(spark, edges, "node bigint, other bigint"))
    )
    assert actual == {frozenset(range(301)), frozenset(range(-199, 0))}


def test_clusters_near_duplicates_and_keeps_one_document_per_cluster(spark):
    rng = random.Random(3)
    originals = [random_text(rng, 400) for _ in range(15)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randrange(5))}"
        for _ in range(90)
    ] + [originals[0]] * 150
    corpus = [
        *enumerate(texts),
        (900, None),
        (901, ""),
        (None, "no id"),
        *[(902, "twice")] * 2,
        (902, "same id"),
    ]
    fingerprints = [reference_simhash(text) for _, text in corpus]
    clusters = reference_clusters(fingerprints)
    min_doc_ids = {
        cluster: sort_nulls_first(
            row for row, fp in zip(corpus, fingerprints) if fp in cluster
        )[0][0]
        for cluster in clusters
    }
    assert any(len(cluster) > 2 for cluster in clusters)

    docs_df = with_clashing_columns(create_documents_df(spark, corpus))
    assert collect_sorted(find_near_duplicates(docs_df)) == sort_nulls_first(
        (row[0], fp, min_doc_ids[cluster])
        for row, fp in zip(corpus, fingerprints)
        for cluster in clusters
        if fp in cluster
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 3
    assert collect_sorted(deduplicated_df, "doc_id") == sort_nulls_first(
        zip(min_doc_ids.values())
    )
    assert_keeps_clashing_columns(deduplicated_df)


def test_empty_input_has_no_near_duplicates(spark):
    assert collect_sorted(find_near_duplicates(create_documents_df(spark, []))) == []
