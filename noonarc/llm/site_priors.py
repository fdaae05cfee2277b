"""Per-document class priors estimated from the other documents on the same site, with hierarchical smoothing.

Each document contributes ``votes``, an array of class probabilities. Votes are summed per group at each level, such as
suffix, domain and host. Starting from the corpus-wide class distribution, each level updates the prior with its group's
votes outside the document's own subgroup, so no vote is counted twice and the document's own are excluded:

    prior = (outside votes + strength * prior) / (number of outside votes + strength)

A sparse site therefore falls back to the prior of its parent level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import aggregate_elementwise, elementwise_product, total
from noonarc.llm.skew import group_sizes, salted_join
from noonarc.workspace import new_folder_path

UNKNOWN = 0
STRENGTH_RANGE = (1.0, 1e6)


def with_site_priors(
    df: DataFrame, levels: list[str], num_classes: int, strength: float | None = None
) -> DataFrame:
    """Add ``prior``, an array with the same length as ``votes``. A null level value leaves the prior unchanged.

    Args:
        df: A narrow, materialised DataFrame with the level columns and ``votes``, which sum to 1 or are all 0.
        levels: Hierarchy columns, from coarsest to finest.
        strength: Weight of the parent level's prior, as a pseudo-count of votes. Estimated per level by default.
    """
    keys = [f"_{level}" for level in levels]
    keyed = df.withColumns(
        {
            f"_{level}": F.when(F.isnotnull(level), F.xxhash64(level)).otherwise(
                UNKNOWN
            )
            for level in levels
        }
    )
    sum_squares = F.sum(_squared_norm("votes")).alias("squares")
    leaves = new_folder_path(
        group_sizes(
            keyed,
            keys,
            aggregate_elementwise("sum", "votes", num_classes).alias("sums"),
            sum_squares,
        )
    )
    vote_sums = aggregate_elementwise("sum", "sums", num_classes)
    global_counts = [(votes or 0.0) + 1 for votes in leaves.agg(vote_sums).first()[0]]
    strengths = (
        [strength] * len(keys)
        if strength
        else estimate_strengths(leaves, keys, num_classes)
    )

    sum_cols = [f"{key}_sums" for key in keys]
    level_sums = leaves.select(*keys, F.col("sums").alias(sum_cols[-1]))
    for depth in range(1, len(keys)):
        groups = new_folder_path(
            group_sizes(leaves, keys[:depth], vote_sums.alias(sum_cols[depth - 1]))
        )
        level_sums = salted_join(level_sums, groups, keys[:depth], keys)

    joined = salted_join(keyed, level_sums, keys, df.columns, sizes=leaves)
    prior = F.lit([votes / sum(global_counts) for votes in global_counts])
    for key, group_col, subgroup_col, weight in zip(
        keys, sum_cols, [*sum_cols[1:], "votes"], strengths, strict=True
    ):
        is_known = (F.col(key) != UNKNOWN).cast("double")
        joined = joined.withColumn(
            group_col, _votes_excluding_subgroup(group_col, subgroup_col, is_known)
        )
        prior = _update_prior(prior, F.col(group_col), weight)
    return joined.select(*df.columns, prior.alias("prior"))


def estimate_strengths(
    leaves: DataFrame, keys: list[str], num_classes: int
) -> list[float]:
    """Estimate each level's prior strength as the ratio of within-group to between-group variance.

    This is empirical Bayes by the method of moments. A level whose groups differ no more than expected by chance gets
    the maximum strength, so it has almost no effect on the prior.
    """
    strengths = []
    for depth, key in enumerate(keys):
        num_votes = total("sums")
        aggregates = [
            aggregate_elementwise("sum", "sums", num_classes).alias("sums"),
            F.sum("squares").alias("squares"),
        ]
        groups = (
            leaves.where((F.col(key) != UNKNOWN) & (num_votes > 0))
            .groupBy(keys[: depth + 1])
            .agg(*aggregates)
        )
        parents = group_sizes(
            groups,
            keys[:depth],
            *aggregates,
            F.sum(_squared_norm("sums") / num_votes).alias("explained"),
            F.sum(num_votes**2).alias("sizes_squared"),
        )
        within_var = F.try_divide(
            F.sum(F.col("squares") - F.col("explained")),
            F.round(F.sum(num_votes - F.col("n"))),
        )
        excess_sum_squares = F.sum(
            F.col("explained") - _squared_norm("sums") / num_votes
        ) - within_var * F.sum(F.col("n") - 1)
        between_var = F.try_divide(
            excess_sum_squares,
            F.round(F.sum(num_votes - F.col("sizes_squared") / num_votes), 6),
        )
        estimate = parents.agg(
            F.when(between_var > 1e-12, within_var / between_var)
        ).first()[0]
        min_strength, max_strength = STRENGTH_RANGE
        strengths.append(
            max_strength
            if estimate is None
            else min(max(estimate, min_strength), max_strength)
        )
    return strengths


def _squared_norm(array_col: str) -> Column:
    return total(elementwise_product(array_col, array_col))


def _votes_excluding_subgroup(
    group_col: str, subgroup_col: str, factor: Column
) -> Column:
    return F.zip_with(
        group_col, subgroup_col, lambda x, y: F.greatest(x - y, F.lit(0.0)) * factor
    )


def _update_prior(prior: Column, votes: Column, strength: float) -> Column:
    smoothed_counts = F.zip_with(
        votes, prior, lambda vote, prob: vote + strength * prob
    )
    return F.aggregate(
        votes,
        F.lit(float(strength)),
        lambda acc, vote: acc + vote,
        lambda total_weight: F.transform(
            smoothed_counts, lambda value: value / total_weight
        ),
    )
