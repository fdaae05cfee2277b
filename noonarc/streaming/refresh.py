"""Persisted features, models and scores, updated incrementally from batches of new samples."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noonarc.functions.clock import month_number
from noonarc.layout import DAY_KEY, SITE_KEY, Samples
from noonarc.operators.baselines import (
    MODEL_SCHEMA,
    SCORE_SCHEMA,
    train_site_baselines,
    has_model,
    score_with_models,
)
from noonarc.operators.features import is_training_day
from noonarc.operators.running_summaries import (
    DAY_STATE_SCHEMA,
    update_day_state,
    staged_summaries,
)
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.keyed_table import KeyedTable
from noonarc.sources.tables import FILE_SCHEMA, list_sample_files, read_sample_files

logger = logging.getLogger(__name__)

BATCH_ID_STRIDE = 10_000_000  # Exceeds the number of months in the timestamp range.


class ScoreStore:
    """Incremental store of features, models and scores that matches a full recompute after every batch.

    A batch rewrites only the affected days and retrains only the sites whose training days are affected.
    Each table tracks its committed batches, so replaying a batch is idempotent and an interrupted run
    resumes where it stopped. A store must always be opened with the same settings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._files = KeyedTable(spark, f"{folder}/files", FILE_SCHEMA, ["path"])
        self._days = KeyedTable(spark, f"{folder}/days", DAY_STATE_SCHEMA, DAY_KEY)
        self._models = KeyedTable(spark, f"{folder}/models", MODEL_SCHEMA, SITE_KEY)
        self._scores = KeyedTable(
            spark,
            f"{folder}/scores",
            f"{SCORE_SCHEMA}, last_received TIMESTAMP_NTZ",
            DAY_KEY,
        )

    def features(self) -> DataFrame:
        """Return the ``features`` of each day that is currently complete."""
        return (
            self._days.read()
            .where(F.col("features").isNotNull())
            .select(*DAY_KEY, "features")
        )

    def models(self) -> DataFrame:
        """Return the current model of each site that has one."""
        return self._models.read()

    def scores(self) -> DataFrame:
        """Return the current scores, with each day's latest sample arrival time in ``last_received``."""
        return self._scores.read()

    def add_batch(self, batch_id: int, samples: Samples) -> None:
        """Add samples to their days without replacing earlier ones. This may complete or invalidate a day."""
        self._rescore()
        if batch_id > self._days.last_batch():
            with staged_summaries(samples, self._settings) as summaries:
                self._apply(batch_id, summaries)

    def catch_up(self, data_dir: str, allow_expired: bool = False) -> None:
        """Ingest all unprocessed sample files, one calendar month at a time.

        Each file is ingested exactly once, regardless of its rows' ``received_at``. New files are recorded before they
        are read, so an interrupted call resumes with the same files. Do not mix this with ``add_batch`` on one store.

        Args:
            allow_expired: Allow previously recorded files to be missing. Their samples still count.

        Raises:
            ValueError: If a recorded file was modified or deleted, since rows would be lost or double-counted.
        """
        self._rescore()
        self._finish_intake(data_dir)
        current_files = list_sample_files(self._spark, data_dir)
        recorded_files = self._files.read()
        expected_files = (
            recorded_files.join(current_files, "path", "left_semi")
            if allow_expired
            else recorded_files
        )
        if changed := expected_files.subtract(current_files).first():
            raise ValueError(
                f"{data_dir}/{changed.path} was changed or removed after it was read; use a new store"
            )
        new_files = current_files.join(recorded_files, "path", "left_anti")
        if not new_files.isEmpty():
            self._files.upsert(self._files.last_batch() + 1, new_files)
            self._finish_intake(data_dir)

    def _finish_intake(self, data_dir: str) -> None:
        """Ingest any pending months from the most recently recorded files, summarising all months in one pass."""
        last_batch = (self._files.last_batch() + 1) * BATCH_ID_STRIDE - 1
        if self._days.last_batch() >= last_batch:
            return
        paths = [file.path for file in self._files.read_last_batch().collect()]
        samples = read_sample_files(self._spark, data_dir, paths)
        with staged_summaries(
            samples, self._settings, also_by={"month": month_number("received_at")}
        ) as summaries:
            months = sorted(
                month for (month,) in summaries.select("month").distinct().collect()
            )
            for batch_id, month in enumerate(
                months, start=last_batch - len(months) + 1
            ):
                if batch_id > self._days.last_batch():
                    self._apply(
                        batch_id, summaries.where(F.col("month") == month).drop("month")
                    )
                    logger.info("Added the new samples of month %d", month)

    def _apply(self, batch_id: int, summaries: DataFrame) -> None:
        previous_state = self._days.read_matching(summaries.select(DAY_KEY))
        self._days.upsert(
            batch_id, update_day_state(previous_state, summaries, self._settings)
        )
        self._rescore()

    def _rescore(self) -> None:
        """Update models and scores for the days in the latest batch, unless they are already up to date."""
        batch_id = self._days.last_batch()
        if batch_id == self._scores.last_batch():
            return
        changed = self._days.read_last_batch().drop("summaries")
        sites = changed.select(SITE_KEY)
        retrain_sites = changed.where(is_training_day(self._settings)).select(SITE_KEY)
        if not retrain_sites.isEmpty():
            histories = self._days.read_matching(retrain_sites).drop("summaries")
            self._models.upsert(
                batch_id,
                train_site_baselines(histories, self._settings),
                delete_where=~has_model(),
            )
            changed = changed.join(retrain_sites, SITE_KEY, "left_anti").unionByName(
                histories
            )

        scores = score_with_models(changed, self._models.read_matching(sites))
        self._scores.upsert(batch_id, scores, delete_where=F.col("prediction").isNull())
