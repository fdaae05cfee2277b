"""Mixing sources to target weights, block by block, in built-in functions only.

1. Each source's documents are laid end to end in a pseudorandom order, and cut into blocks of equally many words.
2. Each output shard draws how many blocks it gets from each source.
3. A source's draws, counted through the shards, go through a new permutation of its blocks in every epoch.
4. The blocks are joined to the draws by their index.

All of that works on sizes and offsets. Texts move only in ``block_texts`` and ``mixed_documents``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.llm.documents import repeat_documents, select_texts
from noonarc.llm.skew import with_offsets, with_ranks, with_shuffled_offsets
from noonarc.operators.joins import join_lookup, get_shuffle_partitions
from noonarc.workspace import new_folder_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 48
DRAWS_PER_STRIP = 4096
SHARDS_PER_BUCKET = 1024
SOURCES_PER_BUCKET = 4096


@dataclass(frozen=True)
class MixConfig:
    """How large a mix is, and how it is cut.

    Attributes:
        budget: The size of the mix, as a multiple of the corpus.
        max_epochs: How often a source may be used at most. What it cannot give goes to the others, by weight.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 1024
    blocks_per_shard: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.block_words, self.blocks_per_shard) < 1
            or min(self.budget, self.max_epochs) < 0
        ):
            raise ValueError(
                "Blocks and shards cannot be empty, nor the budget or the epochs negative"
            )


class MixPlan(NamedTuple):
    """A planned mix.

    Attributes:
        documents: ``doc_id, size, source, source_no, source_size, target``; sizes and targets count words.
        excerpts: One row per output block and document in it. The block is the source's ``draw``-th and lies in
            ``shard``. From its word ``position`` on, it holds ``length`` words of ``doc_id``, beginning at ``start``.
    """

    documents: DataFrame
    excerpts: DataFrame
    recipe: MixConfig


def cycling_weights(*weights: float) -> Column:
    """Weights that repeat through the sources, which are ordered by code point with null last."""
    return F.get(
        F.lit(list(map(float, weights))),
        (F.col("source_no") % len(weights)).cast("int"),
    )


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Column:
    """Weights by the name of the source."""
    listed = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*listed, F.lit(float(others)))


def mix_sources(
    docs: DataFrame, weight: Column, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``doc_id, text, source`` in which every source gives its target, to the nearest word.

    The plan depends only on the rows and the recipe. A null source is a source like any other. A text without words
    has size 0, and nothing is taken of it. A repeated row counts once.

    Args:
        weight: A source's weight, from its ``source`` and ``source_no``. Null or negative counts as 0.
    """
    measured = select_texts(docs, F.col("source").cast("string")).select(
        "doc_id",
        F.struct(
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
            "source",
        ).alias("row"),
    )
    sized = new_folder_path(
        measured.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )
    sources = new_folder_path(compute_source_targets(sized, weight, recipe))
    documents = join_lookup(
        sized,
        sources.select("source", "source_no", "source_size", "target"),
        ["source"],
    )

    draws = _sample_blocks(sample_shard_counts(sources, recipe), sources, recipe)
    excerpts = (
        _pack_blocks(documents, recipe)
        .join(draws, ["source_no", "block"])
        .withColumn("length", F.least("length", F.col("wanted") - F.col("position")))
        .where("length > 0")
        .select(
            "shard",
            "source_no",
            "draw",
            "epoch",
            "position",
            "doc_id",
            "start",
            "length",
        )
    )
    return MixPlan(documents, excerpts, recipe)


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """The mix's documents with ``taken``: how many of their words it holds, repeats counted."""
    taken = mix.excerpts.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return mix.documents.join(taken, "doc_id", "left").fillna({"taken": 0})


def build_block_texts(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """The mix itself: ``shard, slot, source_no, epoch, text``, with each block's words joined by blanks."""
    block = ["shard", "source_no", "draw", "epoch"]
    wanted = mix.excerpts.groupBy("doc_id").agg(
        F.collect_list(F.struct(*block, "position", "start", "length")).alias(
            "excerpts"
        )
    )
    split = select_texts(docs).dropDuplicates(["doc_id"]).join(wanted, "doc_id")
    split = split.select(
        "excerpts", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
    )
    part = F.array_join(
        F.slice("words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")),
        " ",
    )
    parts = split.select("words", F.inline("excerpts")).select(
        *block, "position", part.alias("text")
    )
    in_order = F.array_sort(F.collect_list(F.struct("position", "text")))
    blocks = parts.groupBy(block).agg(F.array_join(in_order["text"], " ").alias("text"))
    shuffled = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(mix.recipe.seed), "source_no", "draw")
    )
    return blocks.select(
        "shard",
        (F.row_number().over(shuffled) - 1).alias("slot"),
        "source_no",
        "epoch",
        "text",
    )


def resample_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """The mix as whole, unchanged rows of ``docs``, each as often as the mix takes it.

    Where a block's edge cuts a document, the part is rounded to a whole copy or to none. The chance of a copy follows
    the part's share (Pareto sampling), and each source stays within half a document of its target.
    """
    taken = new_folder_path(
        count_sampled_words(mix)
        .where("taken > 0")
        .select("doc_id", "source_no", "size", "taken")
    )
    whole = taken.select(
        F.explode(F.array_repeat("doc_id", F.expr("int(taken div size)"))).alias(
            "doc_id"
        )
    )

    cut = taken.withColumn("part", F.col("taken") % F.col("size")).where("part > 0")
    share = F.col("part") / F.col("size")
    luck = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(mix.recipe.seed)), 12) + 0.5
    ) / 2**52
    turn = luck * (1 - share) / (luck * (1 - share) + (1 - luck) * share)
    queue = with_offsets(
        cut,
        "before",
        "source_no",
        F.col("size"),
        F.floor(turn * get_shuffle_partitions(docs)),
        [turn, "doc_id"],
    )
    owed = cut.groupBy("source_no").agg(F.sum("part").alias("owed"))
    rounded_up = (
        join_lookup(queue, owed, ["source_no"])
        .where("before + size / 2 <= owed")
        .select("doc_id")
    )
    return repeat_documents(docs, whole.union(rounded_up))


def compute_source_targets(
    sized: DataFrame, weight: Column, recipe: MixConfig
) -> DataFrame:
    """Each source's ``target`` in words, and the number of blocks that it takes to reach it, ``draws``.

    A target is the source's weight times a common level, or its cap if that is less. There may be as many sources as
    documents, so they never meet in one task.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_ranks(totals, "source_no", [F.asc_nulls_last("source")])
    sources = new_folder_path(
        numbered.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )

    cap = F.col("source_size") * float(recipe.max_epochs)
    size = F.greatest("source_size", F.lit(1))
    planned = (
        sources.withColumn(
            "target",
            F.least(cap, F.col("weight") * _solve_words_per_weight(sources, recipe)),
        )
        .withColumn("quota", F.least(F.round("target").cast("long"), F.floor(cap)))
        .withColumn("blocks", F.ceil(F.col("source_size") / recipe.block_words))
        .withColumn(
            "draws",
            F.floor(F.col("quota") / size) * F.col("blocks")
            + F.ceil(F.col("quota") % size / recipe.block_words),
        )
    )
    counted = planned.withColumn(
        "all_draws", F.lit(planned.agg(F.sum("draws")).first()[0] or 0).cast("long")
    )
    lane = F.floor(F.col("source_no") / SOURCES_PER_BUCKET)
    return with_offsets(
        counted, "draws_before", "all_draws", F.col("draws"), lane, ["source_no"]
    )


def sample_shard_counts(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """``shard, source_no, count``: multinomial counts, given that every source's counts add up to its draws.

    Free multinomial counts would miss the targets by their noise, and break the caps. Under the condition, all orders
    of the sources' draws are equally likely, so a permutation deals the draws to the slots of the shards.
    """
    first = F.explode(F.sequence(F.lit(0), F.col("draws") - 1, F.lit(DRAWS_PER_STRIP)))
    strips = sources.where("draws > 0").withColumn("first", first)
    draw = F.explode(
        F.sequence("first", F.least(F.col("first") + DRAWS_PER_STRIP, "draws") - 1)
    )
    draws = strips.repartition(
        get_shuffle_partitions(sources), "source_no", "first"
    ).withColumn("draw", draw)
    slot = permute_index(
        F.col("draws_before") + F.col("draw"), F.col("all_draws"), F.lit(recipe.seed)
    )
    return draws.groupBy(
        F.floor(slot / recipe.blocks_per_shard).alias("shard"), "source_no"
    ).count()


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size - 1``, chosen by ``key``, sends an index.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which needs no table and fits any size.
    """

    def swap_or_not(place: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - place, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(place, partner)) < 0, partner
        ).otherwise(place)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _solve_words_per_weight(sources: DataFrame, recipe: MixConfig) -> float:
    """The words per unit of weight, once the excess of capped sources has been shared out until it caps no more."""
    level, capped_before = 0.0, None
    while True:
        is_capped = (
            F.col("source_size") * float(recipe.max_epochs) <= F.col("weight") * level
        )
        n_capped, words, capped_words, free_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Decimals add up to the same in any order, which keeps a mix repeatable.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped == capped_before or not free_weight:
            return level
        level = max(
            level,
            (words * recipe.budget - capped_words * recipe.max_epochs)
            / float(free_weight),
        )
        capped_before = n_capped


def _pack_blocks(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Which words of which document each block of each source holds."""
    worded = documents.where("size > 0").select("doc_id", "source_no", "size")
    draw = F.xxhash64(F.lit(recipe.seed), "doc_id")
    laid = with_shuffled_offsets(
        worded, "offset", "source_no", F.col("size"), draw, ["doc_id"]
    )
    begin = F.col("offset")
    end = F.col("offset") + F.col("size")
    words = recipe.block_words
    block_begin = F.col("block") * words
    first = F.greatest(begin, block_begin)
    return laid.withColumn(
        "block",
        F.explode(F.sequence(F.floor(begin / words), F.floor((end - 1) / words))),
    ).select(
        "source_no",
        "block",
        "doc_id",
        (first - block_begin).alias("position"),
        (first - begin).alias("start"),
        (F.least(end, block_begin + words) - first).alias("length"),
    )


def _sample_blocks(
    counts: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """The ``block`` that each draw gets, and how many words its source still ``wanted`` before it."""
    lane = F.floor(F.col("shard") / SHARDS_PER_BUCKET)
    counted = with_offsets(
        new_folder_path(counts), "first", "source_no", F.col("count"), lane, ["shard"]
    )
    counted = join_lookup(
        counted,
        sources.select("source_no", "source_size", "blocks", "quota"),
        ["source_no"],
    )
    draws = (
        counted.repartition(get_shuffle_partitions(counts), "source_no", "shard")
        .withColumn(
            "draw", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
        )
        .withColumns(
            {
                "epoch": F.expr("draw div blocks"),
                "turn": F.col("draw") % F.col("blocks"),
            }
        )
    )
    # A source's short last block ends each epoch, so that the words before a draw follow from its number.
    full_blocks = F.floor(F.col("source_size") / recipe.block_words)
    key = F.xxhash64(F.lit(recipe.seed), "source_no", "epoch")
    block = F.when(
        F.col("turn") < full_blocks, permute_index(F.col("turn"), full_blocks, key)
    ).otherwise(F.col("turn"))
    wanted = (
        F.col("quota")
        - F.col("epoch") * F.col("source_size")
        - F.col("turn") * recipe.block_words
    )
    return draws.select(
        "shard",
        "source_no",
        "draw",
        "epoch",
        F.coalesce(block, F.lit(0)).alias("block"),
        wanted.alias("wanted"),
    )
