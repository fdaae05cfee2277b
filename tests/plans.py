"""Helpers for inspecting every query plan a job executes, not just the plan of the DataFrame it returns."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

FRAME_ACTIONS = ("checkpoint", "collect", "count", "toArrow")
WRITER_ACTIONS = ("parquet", "text", "save")
UNSCALABLE_NODE_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_nodes(plan: str, node_pattern: str) -> int:
    """Count the nodes in a formatted plan that match ``node_pattern``."""
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


def find_single_partition_nodes(plan: str) -> list[str]:
    """Return the nodes in a simple plan that feed a single-partition exchange without a global aggregate or limit."""
    child_nodes = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    return [
        node
        for node in child_nodes
        if not re.search(r"Aggregate\(keys?=\[\]|LocalLimit", node)
    ]


@contextmanager
def recorded_plans(mode: str = "simple") -> Iterator[list[str]]:
    """Record the plan of each DataFrame that is checkpointed, written, collected or counted within the context."""
    plans = []

    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            plans.append(
                explain_plan(
                    target._df if isinstance(target, DataFrameWriter) else target, mode
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, actions in (
            (ClassicDataFrame, FRAME_ACTIONS),
            (DataFrameWriter, WRITER_ACTIONS),
        ):
            for name in actions:
                patch.setattr(cls, name, with_plan_recording(getattr(cls, name)))
        yield plans


def capture_plans(build_df: Callable[[], DataFrame]) -> str:
    """Return the formatted plans of the queries ``build_df`` executes and of the DataFrame it returns."""
    with recorded_plans("formatted") as plans:
        plans.append(explain_plan(build_df()))
    return "\n".join(plans)


def count_shuffled_rows(build_df: Callable[[], DataFrame]) -> int:
    """Count the rows shuffled by the checkpoints and Parquet writes in ``build_df`` and by the DataFrame it returns."""
    counts = []

    def with_shuffle_counting(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            counts.append(
                _run_and_count_shuffled_rows(
                    target._df if isinstance(target, DataFrameWriter) else target
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, name in (
            (ClassicDataFrame, "checkpoint"),
            (DataFrameWriter, "parquet"),
        ):
            patch.setattr(cls, name, with_shuffle_counting(getattr(cls, name)))
        counts.append(_run_and_count_shuffled_rows(build_df()))
    return sum(counts)


def _run_and_count_shuffled_rows(df: DataFrame) -> int:
    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())
