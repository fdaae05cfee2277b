"""Score each day against fixed baselines as soon as the sample streams complete it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.layout import DAY_KEY, DIFFUSE, RATIO, SKY, Samples
from noonarc.operators.baselines import SCORE_SCHEMA, score_with_models
from noonarc.operators.daily import summarise_steady_days
from noonarc.operators.features import (
    BLOCK_KEY,
    BLOCK_SCHEMA,
    assemble_days,
    family_blocks,
    is_training_day,
)
from noonarc.operators.screening import screen
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.keyed_table import KeyedTable
from noonarc.streaming.curves import CurveStore
from noonarc.streaming.job import StreamJob, build_foreach_batch_writer
from noonarc.workspace import staged


def score_arriving_days(
    samples: Samples, models: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Score each test day that is complete given the samples seen so far. The models are never retrained.

    Later samples update a day's score, or delete it if they invalidate the day.
    """
    curves = CurveStore(models.sparkSession, f"{folder}/curves", settings)
    blocks = KeyedTable(
        models.sparkSession, f"{folder}/blocks", BLOCK_SCHEMA, BLOCK_KEY
    )
    scores = KeyedTable(models.sparkSession, f"{folder}/scores", SCORE_SCHEMA, DAY_KEY)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Staging runs the batch's aggregations exactly once. Replays must run them too, to commit their state.
        with staged(batch_df) as staged_df:
            curves.add_batch(batch_id, staged_df.where(F.isnull("position")))
            summaries = staged_df.where(F.isnotnull("position")).select(
                *BLOCK_KEY, "values"
            )
            blocks.upsert(
                batch_id, family_blocks(DIFFUSE, curves.revised_fits()).union(summaries)
            )
        affected_days = assemble_days(
            blocks.read_matching(blocks.read_last_batch().select(DAY_KEY))
        )
        updated_scores = score_with_models(affected_days, models)
        scores.upsert(
            batch_id, updated_scores, delete_where=F.col("prediction").isNull()
        )

    stream = _union_samples_and_summaries(
        samples.where(~is_training_day(settings)), settings
    )
    return StreamJob(
        [build_foreach_batch_writer(stream, f"{folder}/checkpoint", write_batch)],
        scores.read,
    )


def _union_samples_and_summaries(samples: Samples, settings: Settings) -> DataFrame:
    """Union the updated ratio and sky blocks with new screened diffuse samples, whose ``position`` is null."""
    ratio, sky = (
        family_blocks(family, summarise_steady_days(series, family, settings))
        for family, series in ((RATIO, samples.ratio), (SKY, samples.sky))
    )
    diffuse = screen(samples.diffuse, DIFFUSE, settings).drop(DIFFUSE.variability)
    return ratio.union(sky).unionByName(diffuse, allowMissingColumns=True)
