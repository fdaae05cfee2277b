"""Tests for mixing sources to target weights."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from noonarc.llm import jobs, mixing
from noonarc.llm.mixing import MixConfig, cycling_weights, compute_source_targets
from tests.comparing import assert_same_rows
from tests.made_up import make_df

SIZES = {
    "hot": [37, 0, 1, 250, 16] * 8,
    "small": [5, 9],
    "unused": [30],
    None: [8] * 30,
}
WEIGHTS = {"hot": 1, "small": 5, None: 0.25}
RECIPE = MixConfig(budget=0.5, block_words=16, blocks_per_shard=10)


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights.get(source, 0) for source in sizes if source not in capped
        )
        targets = {
            name: 2 * size if name in capped else scale * weights.get(name, 0)
            for name, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def make_traceable_documents(spark):
    """Build documents in which each word encodes its source, document ID and position."""
    specs = [(source, size) for source, sizes in SIZES.items() for size in sizes]
    rows = [
        (i, "\n".join(f"{source}:{i}:{k}" for k in range(size)), source)
        for i, (source, size) in enumerate(specs)
    ]
    return make_df(spark, "doc_id BIGINT, text STRING, source STRING", rows)


@pytest.fixture(scope="module")
def mix(spark):
    mix_plan = mixing.mix_sources(
        make_traceable_documents(spark), mixing.weights_by_source(WEIGHTS), RECIPE
    )
    return mix_plan._replace(excerpts=mix_plan.excerpts.checkpoint())


@pytest.fixture(scope="module")
def targets():
    return reference_targets(
        {source: sum(sizes) for source, sizes in SIZES.items()}, WEIGHTS, RECIPE.budget
    )


def test_job_samples_target_word_count_for_each_source(spark, corpus_dir, corpus):
    rows = jobs.source_mix(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        {(i, len(re.findall("[^ \t-\r]+", text))) for i, text in corpus}
    )
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    expected = reference_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
    )
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], expected[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
    assert sampled_counts == pytest.approx(expected, abs=0.5)


def test_blocks_fill_shards_and_match_planned_word_counts(spark, mix, targets):
    blocks = (
        mixing.build_block_texts(make_traceable_documents(spark), mix)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(i, 10) for i in range(len(blocks))
    ]
    assert sum(len(block.text.split()) != 16 for block in blocks) <= 4

    words = [word.split(":") for block in blocks for word in block.text.split()]
    quotas = Counter({str(source): round(target) for source, target in targets.items()})
    assert Counter(source for source, _, _ in words) == quotas
    sampled_df = (
        mixing.count_sampled_words(mix).where("taken > 0").select("doc_id", "taken")
    )
    assert_same_rows(
        sampled_df, list(Counter(int(doc_id) for _, doc_id, _ in words).items())
    )
    assert (
        max(
            Counter(
                (block.epoch, word) for block in blocks for word in block.text.split()
            ).values()
        )
        == 1
    )


def test_document_resampling_is_within_half_a_document_of_each_target(
    spark, mix, targets
):
    rows = mixing.resample_documents(make_traceable_documents(spark), mix).collect()
    assert (
        set(rows) <= set(make_traceable_documents(spark).collect())
        and max(Counter(rows).values()) == 2
    )
    for source, target in targets.items():
        n_words = sum(len(row.text.split()) for row in rows if row.source == source)
        assert abs(n_words - target) <= max(SIZES[source]) / 2 + 0.5


def test_mix_plan_is_independent_of_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    actual = mixing.mix_sources(
        make_traceable_documents(session).repartition(5),
        mixing.weights_by_source(WEIGHTS),
        RECIPE,
    )
    assert_same_rows(actual.excerpts, mix.excerpts)


def test_shard_counts_have_multinomial_variance(spark):
    schema = "source_no INT, draws BIGINT, draws_before BIGINT, all_draws BIGINT"
    sources_df = make_df(
        spark, schema, [(0, 12_000, 0, 40_000), (1, 28_000, 12_000, 40_000)]
    )
    counts = (
        mixing.sample_shard_counts(sources_df, MixConfig(blocks_per_shard=100))
        .where("source_no = 0")
        .toPandas()["count"]
    )
    assert (len(counts), counts.sum()) == (400, 12_000)
    assert counts.var() == pytest.approx(100 * 0.3 * 0.7, rel=0.2)


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_permute_index_is_a_bijection(spark, size):
    index_cols = (
        mixing.permute_index(F.col("id"), F.lit(size), F.lit(key)).alias(f"key_{key}")
        for key in (1, 2)
    )
    first, second = np.array(spark.range(size).select(*index_cols).collect()).T
    assert sorted(first) == sorted(second) == list(range(size))
    if size > 2:
        assert (
            abs(np.corrcoef([np.arange(size), first, second]) - np.eye(3)).max() < 0.1
        )


def test_high_cardinality_sources_get_indices_and_targets_across_partitions(spark):
    n_sources = 9000
    source_col = F.when(F.col("id") < n_sources - 1, F.format_string("host%05d", "id"))
    sizes_df = spark.range(n_sources).select(
        source_col.alias("source"), F.lit(12).cast("long").alias("size")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sources = (
            compute_source_targets(sizes_df, cycling_weights(3, 1, 2), MixConfig())
            .orderBy("source_no")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    names = [*(f"host{i:05}" for i in range(n_sources - 1)), None]
    assert [(row.source_no, row.source) for row in sources] == list(enumerate(names))
    assert [row.target for row in sources] == [24, 10, 20] * (n_sources // 3)
    assert [row.draws_before for row in sources] == [
        5 * (i // 3) + (0, 2, 3)[i % 3] for i in range(n_sources)
    ]
