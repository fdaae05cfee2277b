"""Tests for SimHash fingerprints, covering-mask search and connected components."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from noonarc.llm import jobs
from noonarc.llm.components import EDGE_SCHEMA, connected_components
from noonarc.llm.simhash import covering_masks, compute_simhash, group_fingerprints
from tests.comparing import assert_same_rows
from tests.made_up import make_df


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    ids: list[int], fingerprints: list[int], radius: int = 3
) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_near_duplicate_job_matches_all_pairs_reference(spark, corpus_dir, corpus):
    ids = [doc_id for doc_id, _ in corpus]
    fingerprints = [reference_fingerprint(text) for _, text in corpus]
    expected = list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            reference_components(ids, fingerprints),
            strict=True,
        )
    )
    assert_same_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)


def test_simhash_resolves_ties_to_zero_and_lowercases_only_ascii():
    assert compute_simhash(b"a b c d", 3) == compute_simhash(
        b"A b\n\nC", 3
    ) & compute_simhash(b"b c d", 3)
    assert compute_simhash("É".encode(), 3) != compute_simhash("é".encode(), 3)


def test_any_three_bits_are_excluded_by_some_mask_at_every_level():
    fixed_mask = 0
    for max_free_bits in (64, 31, 15, 7):
        free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
        masks = covering_masks(3, fixed_mask)
        assert (
            len(free_bits) <= max_free_bits
            and len(masks) <= 15
            and fixed_mask not in masks
        )
        assert all(
            any(not mask & sum(1 << bit for bit in bits) for mask in masks)
            for bits in combinations(free_bits, 3)
        )
        fixed_mask = min(masks, key=lambda mask: (mask % 2**64).bit_count())


@pytest.mark.parametrize(("radius", "max_bucket"), [(3, 16), (1, 256)])
def test_grouping_preserves_connectivity_in_skewed_buckets_and_chains(
    spark, radius, max_bucket
):
    rng = random.Random(0)

    def flip_random_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    dense_cluster = [
        flip_random_bits(-1, range(0, 60, 3), rng.randint(0, 7)) for _ in range(500)
    ] + [-1] * 300
    chain = [rng.getrandbits(63)]
    for _ in range(200):
        chain.append(
            flip_random_bits(chain[-1], range(63), rng.choice([1, 3, 3, 3, 3, 4]))
        )
    fingerprints = dense_cluster + chain
    ids = rng.sample(range(len(fingerprints)), len(fingerprints))
    df = make_df(
        spark, "doc_id BIGINT, fingerprint BIGINT", zip(ids, fingerprints, strict=True)
    )
    expected = list(
        zip(
            ids,
            fingerprints,
            reference_components(ids, fingerprints, radius),
            strict=True,
        )
    )
    assert_same_rows(group_fingerprints(df, radius, max_bucket), expected)


def test_finds_connected_components_with_few_edges_per_task(spark):
    session = spark.newSession()
    nodes = random.Random(1).sample(range(-50, 250), 300)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    path, star = nodes[:60], sorted(nodes[60:])
    edges = [*pairwise(path), *((star[-1], leaf) for leaf in star), (999, 999)]
    expected = [
        (node, min(component)) for component in (path, star) for node in component
    ]
    assert_same_rows(
        connected_components(
            make_df(session, EDGE_SCHEMA, sorted(edges)), links_per_merge=10
        ),
        expected,
    )
