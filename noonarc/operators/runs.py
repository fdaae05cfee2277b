"""Number the consecutive runs in an ordered series (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_run_numbers(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Add ``run_no``, which starts at 1 and increments at each row where ``continues`` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn("starts_run", F.when(continues, 0).otherwise(1))
    return flagged.withColumn(
        "run_no", F.sum("starts_run").over(cumulative_window)
    ).drop("starts_run")
