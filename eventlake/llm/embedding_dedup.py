"""Near duplicates among embeddings, found through spherical-cap filters.

A filter is a direction; a vector passes it if the angle between them is small enough. Two vectors
that are close to each other pass many of the same filters, two others hardly any. The directions form
a product code: each is one of a set of random directions for the first half of the components, joined to one
of a set for the second half. The filters that a vector passes are then read off two short
lists of scores, however many filters there are.

The number of filters grows with the table, so that about as many vectors pass each one at any size.
Vectors that pass the same filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import components
from eventlake.llm.shared import settle, sorted_groups


def directions_a_side(count: int, passed: int, shared: int) -> int:
    """How many directions each half of the code needs for ``count`` vectors."""
    return max(4, math.ceil(math.sqrt(count * passed / shared)))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1. Rows are scaled first, so that the squares of very large or small numbers don't matter."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CapFilters:
    """Filters for ``count`` vectors of ``size`` components, each of which exceeds about ``passed`` of them.

    A vector also passes its best ``best`` filters, so that none is left without. The filters follow from
    the arguments, which is all that tasks are sent.
    """

    def __init__(self, size: int, count: int, passed: int, shared: int, seed: int, best: int = 30):
        random = np.random.default_rng(seed)
        side = directions_a_side(count, passed, shared)
        self.best = min(best, side * side)
        self.turn = np.linalg.qr(random.standard_normal((size, size)))[0]
        self.half = (size + 1) // 2
        self.first = self._directions(random, self.half, side)
        self.second = self._directions(random, max(1, size - self.half), side)
        # The score that random directions exceed for ``passed`` filters on average.
        sample = random.standard_normal((400, size))
        one, other = self._scores(sample / np.linalg.norm(sample, axis=1, keepdims=True))
        other = np.sort(other, axis=1)
        low, high = 0.0, 2.0
        for _ in range(30):
            self.least = (low + high) / 2
            mean = np.mean([(side - np.searchsorted(b, self.least - a)).sum() for a, b in zip(one, other, strict=True)])
            low, high = (self.least, high) if mean > passed else (low, self.least)

    @staticmethod
    def _directions(random: np.random.Generator, size: int, count: int) -> np.ndarray:
        directions = random.standard_normal((count, size))
        return directions / np.linalg.norm(directions, axis=1, keepdims=True) / math.sqrt(2)

    def _scores(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = units @ self.turn
        second = turned[:, self.half :] if turned.shape[1] > self.half else np.zeros((len(units), 1))
        return turned[:, : self.half] @ self.first.T, second @ self.second.T

    def passed(self, units: np.ndarray) -> list[np.ndarray]:
        """For each unit vector the numbers of all filters that it passes, in order."""
        found = []
        for a, b in zip(*self._scores(units), strict=True):
            rows, columns = np.flatnonzero(a >= self.least - b.max()), np.flatnonzero(b >= self.least - a.max())
            i, j = np.nonzero(a[rows][:, None] + b[columns] >= self.least)
            if len(i) < self.best:
                # The best sums are among those of the best scores of each side.
                rows, columns = (np.sort(np.argsort(-scores)[: self.best]) for scores in (a, b))
                sums = (a[rows][:, None] + b[columns]).ravel()
                i, j = np.divmod(np.sort(np.argpartition(-sums, self.best - 1)[: self.best]), len(columns))
            found.append(rows[i] * len(b) + columns[j])
        return found


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def shared_before(passed: list[np.ndarray], others: list[np.ndarray], current: int) -> np.ndarray:
    """Which pairs of vectors also share a filter with a smaller number than the current one."""
    sides = []
    numbers = np.unique(np.concatenate([*passed, *others]))
    numbers = numbers[numbers < current]
    for lists in (passed, others):
        side = np.zeros((len(lists), len(numbers)), np.float32)
        for row, own in zip(side, lists, strict=True):
            row[np.searchsorted(numbers, own[own < current])] = 1
        sides.append(side)
    return sides[0] @ sides[1].T > 0


def spanning_links(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links in a matrix to connect all nodes that it connects. ``rows`` and ``columns`` name its nodes."""
    links, row_left, column_left = [], near.any(axis=1), np.ones(len(columns), bool)
    while row_left.any():
        root = int(row_left.argmax())
        row_left[root] = False
        reached = [root]
        while reached:
            row = reached.pop()
            new = np.flatnonzero(near[row] & column_left)
            column_left[new] = False
            links += [(rows[row], columns[c]) for c in new]
            for c in new:
                more = np.flatnonzero(near[:, c] & row_left)
                row_left[more] = False
                links += [(rows[r], columns[c]) for r in more]
                reached += more.tolist()
    return links


def embedding_groups(
    embeddings: DataFrame, least_cosine: float = 0.95, passed: int = 14, shared: int = 16, tile: int = 1024, seed: int = 11
) -> DataFrame:
    """For each row of ``embeddings`` (vec_id, embedding), how many others are near it and its group.

    Returns vec_id, n_links (other rows at a cosine of ``least_cosine`` or more), component_id (the
    smallest vec_id that can be reached over such links, its own included) and kept (whether that is its own).
    Vectors exceed about ``passed`` filters each, and ``shared`` vectors each filter; every vector passes its
    best 30 at least, so that few pairs are missed in tables of any size. No pair below ``least_cosine`` is ever linked. Equal vectors are compared
    as one. Filters that more than ``tile`` vectors pass are cut into tiles, and each pair of tiles is a
    group of its own. Only vectors of the same length are compared, and each length has its own filters. A vector
    that is null or zero or has null or non-finite components links with nothing. Other columns are ignored, and
    no rows give no rows.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.when(usable, numbers).alias("vector"))
    distinct = vectors.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = settle(distinct, "distinct-vectors")
    counts = distinct.groupBy(F.size("vector")).count().where("count > 1").orderBy("count").collect()
    # For each length how many vectors have it, and the number of its first filter.
    by_size, first = {}, 0
    for size, count in counts:
        by_size[size] = (count, first)
        first += directions_a_side(count, passed, shared) ** 2

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {}
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            found = [np.empty(0, np.int64)] * len(sizes)
            for size in by_size.keys() & set(sizes.tolist()):
                count, first = by_size[size]
                if size not in filters:
                    filters[size] = CapFilters(size, count, passed, shared, seed)
                rows = np.flatnonzero(sizes == size)
                vectors = rows_of(batch["vector"].take(pa.array(rows)))
                for row, numbers in zip(rows, filters[size].passed(unit_rows(vectors)), strict=True):
                    found[row] = numbers + first
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["node", "copies", "vector", "passed"])

    schema = "node long, copies long, vector array<double>, passed array<long>"
    decoded = settle(distinct.select("node", "copies", "vector").mapInArrow(listed, schema), "passed-filters")
    sizes = decoded.select(F.explode("passed").alias("filter")).groupBy("filter").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    cut = settle(sizes.where("tiles > 1"), "large-filters")
    filed = decoded.withColumn("filter", F.explode("passed")).join(cut, "filter", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    filed = filed.withColumn("own", F.pmod(F.xxhash64("node"), "tiles"))
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    filed = filed.select("filter", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "node", "copies", "vector", "passed")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["filter", "one", "two"]):
            vectors, nodes, copies = unit_rows(rows_of(group["vector"])), group["node"].to_numpy(), group["copies"].to_numpy()
            same_tile = group["one"][0] == group["two"][0]
            left = np.arange(len(nodes)) if same_tile else np.flatnonzero(group["own"].to_numpy() == group["one"][0].as_py())
            right = left if same_tile else np.setdiff1d(np.arange(len(nodes)), left)
            near = vectors[left] @ vectors[right].T >= least_cosine
            if same_tile:
                np.fill_diagonal(near, False)
            left, right = left[near.any(axis=1)], right[near.any(axis=0)]
            if not len(left):
                continue
            near = near[near.any(axis=1)][:, near.any(axis=0)]
            lists = [np.array(x) for x in group["passed"].to_pylist()]
            counted = near & ~shared_before([lists[i] for i in left], [lists[i] for i in right], group["filter"][0].as_py())
            links = [(nodes[left], counted @ copies[right])]
            if not same_tile:
                links.append((nodes[right], copies[left] @ counted))
            tree = np.array(spanning_links(near, nodes[left], nodes[right]), np.int64).reshape(-1, 2)
            found = [np.concatenate([x[0] for x in links]), np.concatenate([x[1] for x in links])]
            tree_size, size = len(tree), len(found[0])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[found[0], tree[:, 0]]),
                    pa.array(np.r_[found[0], tree[:, 1]]),
                    pa.array(np.r_[found[1], np.zeros(tree_size, np.int64)].astype(np.int64)),
                ],
                ["a", "b", "links"],
            )

    keys = ["filter", "one", "two"]
    links = settle(filed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, "a long, b long, links long"), "vector-links")
    groups = components(links.where("a != b").select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = distinct.join(counts, "node", "left").join(groups, "node", "left")
    named = named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return vectors.join(named, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
