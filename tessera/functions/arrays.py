"""Array and id-pair expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """The two ids ordered by their type's order: (smaller, larger)."""
    return F.least(a, b), F.greatest(a, b)


def array_overlap_count(a: Column | str, b: Column | str, multiset: bool = False) -> Column:
    """Size of the intersection of two arrays.

    As sets by default; with ``multiset`` each common value counts as often as
    its smaller number of occurrences.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    if not multiset:
        return F.size(F.array_intersect(a, b)).cast("bigint")

    def occurrences(arr: Column, v: Column) -> Column:
        return F.size(F.filter(arr, lambda x: x == v))

    return F.aggregate(
        F.array_intersect(a, b),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + F.least(occurrences(a, v), occurrences(b, v)).cast("bigint"),
    )


def pad_or_cut(arr: Column | str, width: Column | int, fill: float = 0.0) -> Column:
    """``arr`` cut to ``width`` values or padded at the end with ``fill``."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    width = F.lit(width) if isinstance(width, int) else width
    return F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.when(i < F.size(arr), F.get(arr, i)).otherwise(F.lit(fill)),
    )


def squared_distance(x: Column, y: Column) -> Column:
    """Squared Euclidean distance of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(x, y, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda acc, d: acc + d)


def euclidean_distance(x: Column, y: Column) -> Column:
    return F.sqrt(squared_distance(x, y))
