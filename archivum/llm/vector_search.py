"""Nearest neighbours by inner product through a tree of k-means clusters."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivum.session import materialize


@dataclass
class Tree:
    """``children[i]`` lists the nodes below node i; a node without any is a leaf. Node 0 is the root."""

    centers: np.ndarray
    children: list[list[int]]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every level the child with the nearest center."""
        at = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                below = np.array(self.children[node])
                nearest = _nearest(vectors[rows], self.centers[below])
                todo += [(int(c), rows[nearest == i]) for i, c in enumerate(below)]
        return at

    def leaves_for(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order: the open node whose center has the largest product goes next."""
        products, queue = self.centers @ query, [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-products[child], child))


def _nearest(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(axis=1)[None, :] - 2 * vectors @ centers.T).argmin(axis=1)


def grow_tree(sample: np.ndarray, leaves: int, branches: int = 8, seed: int = 11) -> Tree:
    """Split the largest cluster into ``branches`` by k-means until there are ``leaves`` clusters."""
    rng = np.random.default_rng(seed)
    centers, children = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])], [[]]
    queue, count = [(-len(sample), 0, np.arange(len(sample)))], 1
    while queue and count < leaves:
        _, node, rows = heapq.heappop(queue)
        distinct = np.unique(sample[rows], axis=0)
        if len(distinct) < 2:
            continue
        means = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(10):
            nearest = _nearest(sample[rows], means)
            means = np.array([sample[rows[nearest == i]].mean(axis=0) if (nearest == i).any() else m for i, m in enumerate(means)])
        nearest = _nearest(sample[rows], means)
        for i, mean in enumerate(means):
            children[node].append(len(centers))
            heapq.heappush(queue, (-int((nearest == i).sum()), len(centers), rows[nearest == i]))
            centers.append(mean)
            children.append([])
        count += len(means) - 1
    return Tree(np.array(centers), children)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def at_least(products: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``products`` its ``k``-th largest value; without so many, minus infinity."""
    if products.shape[1] < k:
        return np.full(len(products), -np.inf)
    return np.partition(products, -k, axis=1)[:, -k]


def _top(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows, other than itself and below its ``bound``; ties go to the smaller id.

    A matrix product finds the rows that may be among them. Their scores are then summed in the order of the
    dimensions, so equal vectors tie wherever they are compared.
    """
    columns = ["query_id", "query_row", "vec_id", "score", "row_id"]
    if not len(queries) or not len(rows):
        return pd.DataFrame(columns=columns)
    rows = rows.sort_values("row_id")
    ids, row_ids, vectors = rows["vec_id"].to_numpy(), rows["row_id"].to_numpy(), _matrix(rows["embedding"])
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    found = []
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        asked, asking = _matrix(part["embedding"]), part["query_row"].to_numpy()
        scores = asked @ vectors.T
        own = np.minimum(np.searchsorted(row_ids, asking), len(row_ids) - 1)
        itself = row_ids[own] == asking
        scores[np.flatnonzero(itself), own[itself]] = -np.inf
        rounding = 1e-9 * longest * np.sqrt((asked**2).sum(axis=1))
        query, row = np.nonzero(scores >= (np.maximum(at_least(scores, k), part["bound"].to_numpy()) - rounding)[:, None])
        kept = row_ids[row] != asking[query]
        query, row = query[kept], row[kept]
        exact = np.concatenate([np.zeros(0), *[np.cumsum(asked[query[i:i + 65536]] * vectors[row[i:i + 65536]], axis=1)[:, -1]
                                               for i in range(0, len(query), 65536)]])
        best = pd.DataFrame({"query_id": part["query_id"].to_numpy()[query], "query_row": asking[query], "vec_id": ids[row],
                             "score": exact, "row_id": row_ids[row]})
        best = best.sort_values(["query_row", "score", "vec_id", "row_id"], ascending=[True, False, True, True])
        found.append(best.groupby("query_row").head(k))
    return pd.concat(found)[columns]


MOST_LEAVES = 256
FOUND = "query_id bigint, query_row bigint, vec_id bigint, score double, row_id bigint"


def usable(vectors: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and every component a finite number."""
    finite = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vectors, lambda x: x != 0), F.lit(False))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrate(tree: Tree, rows: DataFrame, tests: pd.DataFrame, k: int, recall: float) -> int:
    """How many leaves queries must visit to find ``recall`` of their true neighbours among all rows."""
    tests = tests.assign(bound=-np.inf)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _top(tests, batch, k)

    truth = _best(rows.select("row_id", "vec_id", "embedding").mapInPandas(scan, FOUND), k)
    at = truth.join(rows.select("row_id", "leaf"), "row_id").select("query_row", "leaf").toPandas()
    turns = []
    for row_id, vector in zip(tests["query_row"], tests["embedding"], strict=True):
        order = {leaf: i for i, leaf in enumerate(tree.leaves_for(np.asarray(vector, np.float64)), 1)}
        turns += [order[leaf] for leaf in at.loc[at["query_row"] == row_id, "leaf"]]
    return int(np.quantile(turns, recall, method="higher")) if turns else 1


def nearest_neighbours(vectors: DataFrame, queries: Column, *, k: int = 20, recall: float = 0.96, leaf_rows: int = 1000,
                       max_sample: int = 20_000, tests: int = 200, block: int = 16_000) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``vectors`` for which ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; the result has ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``. A tree is grown from at most ``max_sample`` vectors, with about ``leaf_rows`` rows to a leaf (more in
    tables that would need over ``MOST_LEAVES`` leaves, since each visit costs a copy of the query), and every row is
    put into a leaf. The sample also gives each query a score that its neighbours must reach, so most
    leaves return few others. Queries visit leaves best first. The number of visits is the one at which
    ``tests`` queries find ``recall`` of what a scan of all rows finds for them; a query goes on while its leaves
    hold fewer than ``k`` other rows. Leaves with many rows or queries are split into blocks that meet pairwise.

    Vectors that are null, zero or not finite take no part, nor do those of another length than most. Equal
    scores go to the smaller id. Repeated rows are rows of their own. No usable vector: an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    rows = materialize(rows.where(usable(F.col("embedding"))).withColumn("row_id", F.monotonically_increasing_id()))
    size, count = rows.agg(F.mode(F.size("embedding")), F.count(F.lit(1))).first()
    rows = rows.where(F.size("embedding") == F.lit(size or 0))
    chosen = rows.orderBy(F.xxhash64("vec_id", "row_id")).limit(max_sample).select("embedding").toPandas()["embedding"]
    if not len(chosen):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = np.stack(chosen.to_numpy())
    tree = grow_tree(sample, min(max(1, count // leaf_rows), MOST_LEAVES, max(1, len(sample) // 8)))

    @F.pandas_udf("bigint")
    def leaf_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(tree.assign(np.stack(batch.to_numpy())) if len(batch) else [], dtype="int64")

    rows = materialize(rows.withColumn("leaf", leaf_of("embedding")))
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("row_id").alias("query_row"), "embedding")
    visits = _calibrate(tree, rows, asked.orderBy(F.xxhash64("query_row")).limit(tests).toPandas(), k, recall)
    held = {r["leaf"]: r["count"] for r in rows.groupBy("leaf").count().collect()}

    @F.pandas_udf("array<struct<leaf:bigint,open:boolean>>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Leaves to visit. Those that come before ``k`` other rows are seen are ``open``: no bound holds there."""
        for batch in batches:
            found = []
            for query in batch:
                leaves, seen = [], 0
                for turn, leaf in enumerate(tree.leaves_for(query)):
                    if turn >= visits and seen > k:
                        break
                    if leaf in held:
                        leaves.append({"leaf": leaf, "open": seen <= k})
                    seen += held.get(leaf, 0)
                found.append(leaves)
            yield pd.Series(found)

    @F.pandas_udf("double")
    def bound(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The score of the ``k``-th neighbour within the sample, which may hold the query itself."""
        for batch in batches:
            parts = [_matrix(batch.iloc[i:i + 256]) for i in range(0, len(batch), 256)]
            longest = np.sqrt((sample**2).sum(axis=1).max())
            yield pd.Series(np.concatenate([np.zeros(0), *[
                at_least(part @ sample.T, k + 1) - 1e-9 * longest * np.sqrt((part**2).sum(axis=1)) for part in parts]]))

    trips = materialize(asked.select("query_id", "query_row", "embedding", bound("embedding").alias("bound"),
                                     visited("embedding").alias("leaves")))
    blocks = materialize(trips.select(F.explode("leaves.leaf").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("asking"))
                         .join(rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("held")), "leaf")
                         .select("leaf", F.ceil(F.col("asking") / block).alias("q"), F.ceil(F.col("held") / block).alias("r")))
    asking = (trips.select("query_id", "query_row", "embedding", "bound", F.inline("leaves"))
              .withColumn("bound", F.when(F.col("open"), float("-inf")).otherwise(F.col("bound"))).join(blocks, "leaf")
              .select("query_id", "query_row", "embedding", "bound", F.col("leaf").alias("at"), F.pmod(F.xxhash64("query_row"), "q").alias("part"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("r") - 1)).alias("other")))
    answering = (rows.select("row_id", "vec_id", "embedding", "leaf").join(blocks, "leaf")
                 .select("row_id", "vec_id", "embedding", "leaf", F.pmod(F.xxhash64("row_id"), "r").alias("own"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("q") - 1)).alias("asker")))
    found = (asking.groupBy("at", "part", "other").cogroup(answering.groupBy("leaf", "asker", "own"))
             .applyInPandas(lambda asked, held: _top(asked, held, k), FOUND))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
