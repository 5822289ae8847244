"""Exact nearest items by the cosine of sparse vectors.

Pairs of items that share a dimension are far more than the items themselves, so none is written out as a row.
Items are dealt into blocks, and each pair of blocks meets in one task, which keeps
the nearest few of the second block for every item of the first.  Its memory is that of two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.lineage import materialize
from tessera.operators.ranking import first_n_per_group
from tessera.session import ship_package

# Vector entries of a block; smaller tables are cut into up to ``MIN_PARTS`` blocks of at least ``MIN_BLOCK_ENTRIES``.
BLOCK_ENTRIES, MIN_BLOCK_ENTRIES, MIN_PARTS = 2_000_000, 20_000, 6


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _offsets(table: pa.Table) -> np.ndarray:
    return np.append(0, np.cumsum(table["size"].to_numpy()))


def _nearest(lefts: pa.Table, rights: pa.Table, k: int) -> list[np.ndarray]:
    """Left row, right row, shared dimensions, similarity and its square: for each left row, the ``k`` nearest right ones."""
    dims = _flat(rights["dims"])
    order = np.argsort(dims, kind="stable")
    owner, owned = np.repeat(np.arange(len(rights)), rights["size"].to_numpy())[order], _flat(rights["values"])[order]
    known, first, count = np.unique(dims[order], return_index=True, return_counts=True)
    dims, values, ends = _flat(lefts["dims"]), _flat(lefts["values"]), _offsets(lefts)
    place = np.minimum(np.searchsorted(known, dims), len(known) - 1)
    count_of = np.where(known[place] == dims, count[place], 0)
    ids, norms = rights["item"].to_numpy(), rights["norm"].to_numpy()
    dots, shared, last = np.zeros(len(rights)), np.zeros(len(rights), np.int64), np.zeros(len(rights), np.int64)
    found = []
    for row, (item, norm) in enumerate(zip(lefts["item"].to_numpy(), lefts["norm"].to_numpy())):
        entries = slice(ends[row], ends[row + 1])
        counts = count_of[entries]
        steps = np.arange(counts.sum())
        met = steps + np.repeat(first[place[entries]] - np.cumsum(counts) + counts, counts)
        others = owner[met]
        np.add.at(dots, others, np.repeat(values[entries], counts) * owned[met])
        np.add.at(shared, others, 1)
        last[others] = steps
        others = others[last[others] == steps]  # each once
        dot, both = dots[others], shared[others]
        dots[others], shared[others] = 0, 0
        product = norm * norms[others]
        square = np.where(ids[others] == item, -np.inf, dot * np.abs(dot) / product)
        best = np.arange(len(others))
        if len(best) > k:
            best = np.flatnonzero(square >= np.partition(square, -k)[-k])
        best = best[np.lexsort((ids[others[best]], -square[best]))][:k]
        best = best[square[best] > -np.inf]
        found.append((np.full(len(best), row), others[best], both[best], dot[best] / np.sqrt(product[best]), square[best]))
    return [np.concatenate(column) for column in zip(*found)]


def nearest_items(entries: DataFrame, k: int = 10, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``(item, other, shared, similarity, square)``: each item's ``k`` most similar others, ties to the smaller id.

    ``entries (item, dim, value)`` holds each item's values other than zero, one row for each dimension; items and
    dimensions are whole numbers.  Only items that share a dimension are compared.  ``square`` is that of the similarity,
    with its sign: for whole numbers, equal cosines have equal squares.
    """
    ship_package(entries.sparkSession)
    vector = F.array_sort(F.collect_list(F.struct("dim", "value")))
    vectors = materialize(entries.dropna().groupBy("item").agg(vector.alias("vector"), F.sum(F.col("value") ** 2).alias("norm"))
                          .select("item", "norm", F.size("vector").alias("size"), F.col("vector.dim").alias("dims"),
                                  F.col("vector.value").alias("values")))
    total = vectors.agg(F.sum("size")).first()[0] or 0
    parts = max(1, math.ceil(total / block_entries), min(MIN_PARTS, total // MIN_BLOCK_ENTRIES))
    own, every = F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    kind = vectors.schema["item"].dataType
    schema = T.StructType([T.StructField("item", kind), T.StructField("other", kind), T.StructField("shared", T.LongType()),
                           T.StructField("similarity", T.DoubleType()), T.StructField("square", T.DoubleType())])

    def block(lefts: pa.Table, rights: pa.Table) -> pa.Table:
        if not len(lefts) or not len(rights):
            return pa.table([lefts["item"][:0], lefts["item"][:0], pa.array([], pa.int64()), *[pa.array([], pa.float64())] * 2], schema.names)
        left, right, *measures = _nearest(lefts, rights, k)
        return pa.table([lefts["item"].take(pa.array(left)), rights["item"].take(pa.array(right)), *map(pa.array, measures)], schema.names)

    left, right = (vectors.select(own.alias(mine), every.alias(other), *[F.col(c).alias(c) for c in vectors.columns])
                   for mine, other in ("ab", "ba"))
    near = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(block, schema)
    return first_n_per_group(near, ["item"], [F.col("square").desc(), F.col("other").asc()], k)
