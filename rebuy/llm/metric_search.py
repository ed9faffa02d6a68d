"""Exact top-k search by inner product over a paged metric tree.

Vectors get one more coordinate that gives all of them the same length; then
the largest inner product is the smallest distance, and the triangle
inequality holds.  The tree's upper level is at most ``NODES`` routing vectors
with covering radii; below each lie pages of bounded size that store every
vector's distance to its routing vector (the parent distance).

A query first searches one page of its nearest node, which bounds its k-th best
score.  It then visits only nodes whose covering radius reaches into that
bound, and inside a page compares only vectors whose stored parent distance
could satisfy it.  The bound is exact, so no result is lost.  Very long vectors
have a tree of their own, as one of them would stretch all distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import materialize

NODES = 64
PAGE_ROWS = 20_000
QUERY_BLOCK_ROWS = 20_000
# Squared length from which a vector belongs to the tree of long vectors.
LONG_SQUARE = 2.0 ** 50


def quantized(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for unusable vectors.

    A vector is unusable if it is missing or holds a missing or non-finite
    component, or one whose result passes 64 bits.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double"))
                   | (F.abs(x.cast("double")) * scale >= 2.0 ** 63))
    return F.when(F.col(vector).isNotNull() & ~bad, scaled)


def _matrix(column: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    """Rows of a list column, cut or padded with zeros to ``width``."""
    matrix = np.zeros((len(column), width), dtype=kind)
    for i, row in enumerate(column):
        matrix[i, :len(row)] = row[:width]
    return matrix


def _distance(norms: np.ndarray, longest: float, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(norms + longest - 2 * products, 0))


def _slack(norms: np.ndarray, longest: float, width: int) -> np.ndarray:
    """More than rounding can change in the distances that a search compares."""
    return np.sqrt((width + 8) * 2.0 ** -47 * (norms + 2 * longest))


def _number_kind(largest_product: float) -> type:
    """The fastest type in which no sum of a product of that size is rounded."""
    return (np.float64 if largest_product < 2.0 ** 52
            else np.int64 if largest_product < 2.0 ** 62 else object)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables have ``id`` and ``vector`` (lists of integers); a vector with the
    query's own id is left out.  Returns ``query_id, rank, id, score``, ties going
    to the smaller id, and fewer rows where there are fewer vectors.  Scores are
    exact; one beyond 64 bits becomes the nearest 64-bit number.
    """
    square = F.aggregate("vector", F.lit(0.0),
                         lambda total, x: total + x.cast("double") * x.cast("double"))
    vectors = materialize(vectors.filter("vector IS NOT NULL").select(
        "id", F.col("vector").cast("array<bigint>").alias("vector"), square.alias("square")), "vectors")
    queries = queries.filter("vector IS NOT NULL").select(
        "id", F.col("vector").cast("array<bigint>").alias("vector"))
    found = vectors.sparkSession.createDataFrame([], "query_id bigint, id bigint, score bigint")
    for part, item in ((vectors.filter(F.col("square") < LONG_SQUARE), "int"),
                       (vectors.filter(F.col("square") >= LONG_SQUARE), "bigint")):
        if not part.isEmpty():
            found = found.unionByName(_best_in_tree(part, queries, k, f"array<{item}>"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _best_in_tree(vectors: DataFrame, queries: DataFrame, k: int, kind: str) -> DataFrame:
    """``query_id, id, score`` of each query's best vectors in one tree, and some others.

    ``vectors`` has ``id``, ``vector`` and its squared length ``square``; ``kind`` is the
    type that stores a vector.
    """
    longest, width = vectors.agg(F.max("square"), F.max(F.size("vector"))).first()
    vectors = vectors.select("id", F.col("vector").cast(kind).alias("vector"))
    sample = (vectors.orderBy(F.xxhash64("id"), "id").limit(NODES).toPandas())
    routes = _matrix(sample["vector"], width)
    lift = np.sqrt(np.maximum(longest - (routes ** 2).sum(axis=1), 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector").to_pandas(), width)
            up = np.sqrt(np.maximum(longest - (matrix ** 2).sum(axis=1), 0))
            away = _distance(longest, longest, matrix @ routes.T + np.outer(up, lift))
            node = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(node.astype(np.int32)),
                 pa.array(away[np.arange(len(node)), node])], ["id", "vector", "node", "parent"])

    placed = materialize(vectors.mapInArrow(
        assign, f"id bigint, vector {kind}, node int, parent double"), "nodes")
    nodes = placed.groupBy("node").agg(F.count(F.lit(1)), F.max("parent")).toPandas()
    pages, radius = np.zeros(len(routes), int), np.full(len(routes), -np.inf)
    for node, rows, reach in nodes.itertuples(index=False):
        pages[node], radius[node] = -(-rows // PAGE_ROWS), reach

    def visits(first: bool):
        """Pages a query has to search: the first one, or all that its bound leaves."""
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _matrix(batch.column("vector").to_pandas(), width)
                norms = (matrix ** 2).sum(axis=1)
                slack = _slack(norms, longest, width)
                away = _distance(norms[:, None], longest, matrix @ routes.T)
                nearest = np.where(np.isfinite(radius), away - radius, np.inf)
                out = []
                for i, bound in enumerate(batch.column("bound").to_numpy(zero_copy_only=False)):
                    home = int(nearest[i].argmin())
                    if first:
                        out.append((i, home, 0))
                        continue
                    limit = _distance(norms[i], longest, bound) + slack[i]
                    out += [(i, n, p) for n in np.flatnonzero(nearest[i] <= limit).tolist()
                            for p in range(pages[n]) if (n, p) != (home, 0)]
                rows, node, page = (np.array(x, dtype=np.int32) for x in zip(*out)) if out else (
                    np.array([], dtype=np.int32) for _ in range(3))
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(node), pa.array(page)],
                    ["id", "vector", "bound", "node", "page"])
        return route

    def search(page: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """Best ``k`` vectors of one page for each of its queries."""
        found = []
        if len(page) and len(asked):
            page = page.sort_values(["parent", "id"])
            ids, parent = page["id"].to_numpy(), page["parent"].to_numpy()
            matrix, ask = _matrix(page["vector"], width), _matrix(asked["vector"], width)
            norms = (ask ** 2).sum(axis=1)
            away = _distance(norms, longest, ask @ routes[page["node"].iloc[0]])
            limit = _distance(norms, longest, asked["bound"].to_numpy()) + _slack(norms, longest, width)
            exact = {np.float64: (matrix, ask)}
            low, high = np.searchsorted(parent, away - limit), np.searchsorted(
                parent, away + limit, side="right")
            for i, query_id in enumerate(asked["id"].tolist()):
                near = ids[low[i]:high[i]]
                number = _number_kind(np.sqrt(norms[i] * longest))
                if number not in exact:
                    exact[number] = tuple(_matrix(x["vector"], width, number) for x in (page, asked))
                rows, one = exact[number]
                scores = rows[low[i]:high[i]] @ one[i]
                if number is object:
                    scores = np.clip(scores, -2 ** 63, 2 ** 63 - 1)
                scores = scores.astype(np.int64)
                others = near != query_id
                near, scores = near[others], scores[others]
                if len(scores) > k:
                    least = np.partition(scores, -k)[-k]
                    near, scores = near[scores >= least], scores[scores >= least]
                best = np.lexsort((near, -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "id": near[best],
                                           "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "id": [], "score": []}, dtype="int64")

    blocks = max(1, -(-queries.count() // QUERY_BLOCK_ROWS))
    counts = F.lit(pages.tolist())
    tree = placed.select(
        "id", "vector", "node", "parent",
        F.pmod(F.xxhash64("id"), F.greatest(F.get(counts, F.col("node")), F.lit(1))).cast("int")
        .alias("page"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["node", "page", "block"]

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInArrow(visits(first), "id bigint, vector array<bigint>, bound double, "
                                "node int, page int")
        sent = sent.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return (tree.groupBy(*keys).cogroup(sent.groupBy(*keys))
                .applyInPandas(lambda a, b: search(a, b), "query_id bigint, id bigint, score bigint"))

    asked = queries.withColumn("bound", F.lit(float("-inf")))
    home = materialize(searched(asked, True), "first-pages")
    bounds = (home.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("s"))
              .filter(F.col("n") == k).select(F.col("query_id").alias("id"), "s"))
    bounded = asked.drop("bound").join(bounds, "id", "left").select(
        "id", "vector", F.coalesce(F.col("s").cast("double"), F.lit(float("-inf"))).alias("bound"))
    return home.unionByName(searched(bounded, False))
