"""Helpers for array columns that hold short vectors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def elementwise_difference(left: Column | str, right: Column | str) -> Column:
    """Compute ``left - right`` element-wise."""
    return F.zip_with(left, right, lambda a, b: a - b)


def elementwise_product(left: Column | str, right: Column | str) -> Column:
    """Compute ``left * right`` element-wise."""
    return F.zip_with(left, right, lambda a, b: a * b)


def total(values: Column | str) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def aggregate_elementwise(agg_func: str, column: str, size: int) -> Column:
    """Apply a SQL aggregate, such as ``sum``, element-wise across a group's arrays."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({column}[{i}])' for i in range(size))})"
    )


def reduce_arrays(column: str, combine: Callable[[Column, Column], Column]) -> Column:
    """Collect a small group's arrays and reduce them element-wise. Return null if there are none."""
    arrays = F.collect_list(column)
    tail = F.slice(arrays, 2, F.size(arrays))
    return F.aggregate(
        tail, F.get(arrays, 0), lambda acc, x: F.zip_with(acc, x, combine)
    )


def collect_sorted_structs(*columns: str, where: Column | None = None) -> Column:
    """Collect a group's rows into an array of structs, sorted so the result is independent of input order."""
    row = F.struct(*columns)
    return F.sort_array(F.collect_list(row if where is None else F.when(where, row)))


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return F.expr(f"array({', '.join(map(repr, names))})")[F.col(index_col)]
