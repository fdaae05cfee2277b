"""Near-duplicate detection: SimHash fingerprints, searched with a covering family of bit masks.

See Charikar 2002, "Similarity Estimation Techniques from Rounding Algorithms", and Pagh 2016, "Locality-sensitive
Hashing without False Negatives".
"""

import json
from itertools import count, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from noonarc.llm.documents import filter_documents, select_texts
from noonarc.llm.skew import group_sizes, salted_join
from noonarc.llm.tasks import Batches, map_batches, map_rows
from noonarc.workspace import new_folder_path

HASH_SEED = 42
HASHES_PER_CHUNK = 65_535  # Maximum value of a uint16 counter.
BUCKET_KEY = ["mask", "bits"]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    The search has no false negatives and runs once per distinct fingerprint. Null texts and texts without words
    get fingerprint zero and are linked like any other. Duplicate rows are preserved.

    Args:
        max_bucket_size: Maximum number of fingerprints compared pairwise. Affects the plan, never the result.

    Returns:
        ``doc_id``, ``fingerprint`` as a signed long, and ``component_id``, the smallest id in the component.
    """
    if shingle_words < 1 or radius < 0 or max_bucket_size < 2**radius:
        raise ValueError(
            "Need shingle_words >= 1, radius >= 0 and max_bucket >= 2 ** radius"
        )
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    fingerprints = map_rows(
        texts,
        lambda text: [compute_simhash(text, shingle_words)],
        ["text"],
        "fingerprint BIGINT",
    )
    return group_fingerprints(new_folder_path(fingerprints), radius, max_bucket_size)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the lowest-id row of each ``find_near_duplicates`` cluster, unchanged. Duplicate rows are kept once."""
    clusters = find_near_duplicates(docs, shingle_words, radius)
    return filter_documents(
        docs, clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame of ``doc_id`` and ``fingerprint``."""
    nodes = new_folder_path(
        group_sizes(fingerprints, ["fingerprint"], F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _build_similarity_edges(nodes.drop("n"), radius, max_bucket_size)
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    labelled = salted_join(
        fingerprints, labels, ["fingerprint"], ["doc_id"], sizes=nodes
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of a text's shingle hashes, after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks that extend ``base_mask``, such that any set of ``radius`` other bits is excluded by some mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and each such vector v selects the
    bits whose vector has an odd dot product with v. Some v is orthogonal to any ``radius`` vectors. Masks are signed.
    """
    # Sort unit vectors first so that every mask includes a free bit whenever there are more than ``radius`` of them.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not base_mask & bit
    ]
    masks = (
        sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return sorted({base_mask | mask for mask in masks})


def _build_similarity_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Build edges that connect all fingerprints within ``radius``, at most one per fingerprint and bucket.

    Oversized buckets are split with new covering masks over the bits in which their members can still differ. Each
    split halves those bits, and since the members are distinct, no bucket is oversized after about three levels.
    """
    df, masks, buckets = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        None,
    )
    while masks:
        mask_families = F.lit(
            json.dumps({mask: covering_masks(radius, mask) for mask in masks})
        )
        child_masks = F.from_json(mask_families, "MAP<STRING, ARRAY<BIGINT>>")[
            F.col("mask").cast("string")
        ]
        df = df.withColumn("mask", F.explode(child_masks)).withColumn(
            "bits", F.expr("fingerprint & mask")
        )
        if buckets is not None:
            df = new_folder_path(
                df.distinct()
            )  # Deduplicate, since two masks may share a child mask.
        oversized = new_folder_path(
            group_sizes(df, BUCKET_KEY).where(F.col("n") > max_bucket_size)
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]

        within_limit = (
            salted_join(df, oversized, BUCKET_KEY, ["node"], "left_anti")
            if masks
            else df
        )
        # Most buckets have one member, so map-side aggregation before the shuffle would only add a sort.
        members = F.collect_list(F.struct("node", "fingerprint")).alias("members")
        grouped = within_limit.repartition(*BUCKET_KEY).groupBy(BUCKET_KEY).agg(members)
        candidates = grouped.where(F.size("members") > 1).select("members")
        buckets = candidates if buckets is None else buckets.union(candidates)
        if masks:
            df = salted_join(df, oversized, BUCKET_KEY, ["node"], "left_semi")
    return _link_within_buckets(buckets, radius)


def _link_within_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    def build_edges(batches: Batches) -> Batches:
        for batch in batches:
            nodes, fingerprints = (
                field.to_numpy() for field in batch["members"].flatten().flatten()
            )
            sizes = batch["members"].value_lengths().to_numpy()
            fingerprints = fingerprints.view(np.uint64)
            bucket_end = np.repeat(sizes.cumsum(), sizes)
            roots = np.arange(len(nodes))
            left = np.arange(len(nodes))
            for offset in count(1):
                left = left[left + offset < bucket_end[left]]
                if not len(left):
                    break
                matches = left[
                    np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                    <= radius
                ]
                union_sets(roots, matches, matches + offset)
            yield build_star_edges(nodes, roots)

    # Materialise the edges so that a task does not need a second Python worker for the next step.
    return new_folder_path(map_batches(buckets, build_edges, EDGE_SCHEMA))
