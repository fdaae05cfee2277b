"""Shared working storage that is accessible to all executors and survives executor loss."""

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from noonarc.sources.filesystem import create_marker, hadoop_path, list_names
from noonarc.sources.results import publish_table

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="noonarc-"))
    return context.getCheckpointDir()


def new_folder_path(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that its consumers do not each recompute it."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Return the given output folder, or generate and log a new path if none is given."""
    if not folder:
        folder = new_folder(spark, purpose)
        logger.warning("No output folder was given, so the results go to %s", folder)
    return folder


def resolve_resumable_folder(
    spark: SparkSession, folder: str | None, purpose: str, *parameters: object
) -> str:
    """Return the folder for a resumable job, generating a new one if none is given.

    Reusing state aggregated with different parameters would silently give wrong results. The first run
    therefore records a hash of its purpose and parameters, and later runs are rejected if theirs differs.
    """
    folder = resolve_output_folder(spark, folder, purpose)
    digest = hashlib.sha256(repr((purpose, *parameters)).encode()).hexdigest()
    recorded_digests = list_names(spark, f"{folder}/_parameters")
    if not recorded_digests:
        create_marker(spark, f"{folder}/_parameters/{digest}")
    elif recorded_digests != [digest]:
        raise ValueError(
            f"{folder} was started by another job or with other parameters; use a new folder"
        )
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint folder and delete it on exit."""
    folder = new_folder(spark, purpose)
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every ``new_scratch_folder`` allocated within the block. Write results before exiting."""
    with scratch_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a table backing a lazy result. It is only cleaned up inside a ``scratch_scope``."""
    return (
        f"{_scope.get() or get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as a Parquet table for the duration of a ``with`` block, so that reads can be pruned."""
    with scratch_folder(frame.sparkSession, "staged") as folder:
        yield publish_table(frame, f"{folder}/rows")


def run_concurrently(
    spark: SparkSession, action: Callable, *arguments: Sequence
) -> list:
    """Run a concurrent ``map`` over a few independent Spark actions, sharing the cluster and the caller's job group."""
    with ThreadPoolExecutor(len(arguments[0])) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*arguments, strict=True)
        ]
        return [future.result() for future in futures]
