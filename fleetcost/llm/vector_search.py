"""Nearest-neighbour search with a permutation index.

A few hundred vectors serve as pivots.  Every vector is represented by its nearest pivots
in order of distance: vectors that see the same pivots in nearly the same order lie close
together.  The index is inverted: each pivot lists the vectors that have it among their
nearest, with its rank there.  A query walks the lists of its own nearest pivots, adds up
how far the ranks are apart (the footrule distance, where a missing pivot counts as ranked
last), and the vectors with the smallest sums are compared exactly.

The index is a table of blocks, each with the lists of some thousand vectors, so a search is
a join of query blocks with index blocks and every task holds one of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.shared import stored
from fleetcost.llm.vectors import matrix, usable

PIVOTS = 512
SAMPLE = 1024  # vectors that pivots are chosen from
RANKED = 64  # nearest pivots that represent a vector
BLOCK = 8192  # vectors in an index block, about
QUERY_BLOCK = 256
#: Share of a block that is compared exactly, and how near to the best footrule sums a vector is compared in any case.
SHORTLIST, CLOSE = 0.15, 0.7


def spread_out(sample: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` vectors of a sample, none close to another.

    Pivots inside one dense cluster would be ranked by noise.
    """
    squares = (sample**2).sum(axis=1)
    far = np.sqrt(np.maximum(squares[:, None] + squares - 2 * sample @ sample.T, 0))
    least, kept = np.median(far) / 2, []
    for i in range(len(sample)):
        if len(kept) < most and (far[i, kept] > least).all():
            kept.append(i)
    return sample[kept or [0]]


def nearest_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :RANKED]


def inverted(order: np.ndarray, n_pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors and ranks listed by pivot, and where each pivot's list begins, with the end added."""
    pivot = order.ravel()
    by_pivot = np.argsort(pivot, kind="stable")
    begins = np.searchsorted(pivot[by_pivot], np.arange(n_pivots + 1))
    vector, rank = np.divmod(by_pivot, order.shape[1])
    return vector.astype(np.int32), rank.astype(np.int16), begins.astype(np.int32)


def shortlist(query: np.ndarray, vector: np.ndarray, rank: np.ndarray, begins: np.ndarray, n: int, k: int) -> np.ndarray:
    """Vectors of a block worth an exact comparison, ties included.

    Nearness is what the footrule distance falls short of its maximum.  Besides the nearest
    share of the block, all that come close to the ``k``-th nearest are taken, so
    that a dense cluster is not cut in two.
    """
    near = np.zeros(n, np.int32)
    for at, pivot in enumerate(query):
        listed = slice(begins[pivot], begins[pivot + 1])
        near[vector[listed]] += len(query) - np.abs(rank[listed].astype(np.int32) - at)
    take = max(k, math.ceil(SHORTLIST * n))
    if take >= n:
        return np.arange(n)
    ordered = np.partition(near, (n - take, n - k))
    return np.flatnonzero(near >= min(ordered[n - take], CLOSE * ordered[n - k]))


def _blocks(rows: DataFrame, number: int, pack, schema: str) -> DataFrame:
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(number)).cast("int"))
    return dealt.groupBy("block").applyInPandas(pack, f"block int, {schema}")


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id.  A query is not its own neighbour: rows
    with its id are left out.  Vectors that are null, zero or hold null or non-finite
    numbers take no part; all others must have one length.  Ids that are null take no part either.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.where(usable(embedding) & F.col(vec_id).isNotNull()).select(
            F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))

    every, asked = stored(rows(vectors), "searched"), stored(rows(queries).dropDuplicates(["id"]), "queries")
    sample = every.select("v").dropDuplicates().orderBy(F.xxhash64("v")).limit(SAMPLE).toPandas()
    result = "query_id bigint, vec_id bigint, score double"
    if sample.empty:
        return every.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = every.sparkSession.sparkContext.broadcast(spread_out(matrix(sample["v"]), PIVOTS))
    n_blocks, n_query_blocks = (max(1, math.ceil(df.count() / most)) for df, most in ((every, BLOCK), (asked, QUERY_BLOCK)))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        x = matrix(rows["v"])
        lists = inverted(nearest_pivots(x, pivots.value), len(pivots.value))
        parts = [rows["id"].to_numpy(np.int64), x, *lists]
        return pd.DataFrame([[rows["block"].iat[0], *[p.tobytes() for p in parts]]], columns=["block", "ids", "v", "vector", "at", "begins"])

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[rows["block"].iat[0], rows["id"].to_numpy(np.int64).tobytes(), matrix(rows["v"]).tobytes()]],
                            columns=["block", "query_ids", "q"])

    indexed = stored(_blocks(every, n_blocks, index, "ids binary, v binary, vector binary, at binary, begins binary"), "vector-index")
    asking = _blocks(asked, n_query_blocks, ask, "query_ids binary, q binary").select(
        "query_ids", "q", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = pivots.value.shape[1]
        for batch in batches:
            for piece in batch.itertuples():
                ids, query_ids = np.frombuffer(piece.ids, np.int64), np.frombuffer(piece.query_ids, np.int64)
                x, q = np.frombuffer(piece.v).reshape(-1, size), np.frombuffer(piece.q).reshape(-1, size)
                lists = [np.frombuffer(b, kind) for b, kind in ((piece.vector, np.int32), (piece.at, np.int16), (piece.begins, np.int32))]
                found = []
                for query_id, point, order in zip(query_ids, q, nearest_pivots(q, pivots.value)):
                    some = shortlist(order, *lists, len(ids), k + 1)
                    some = some[ids[some] != query_id]
                    distance = np.sqrt(((x[some] - point) ** 2).sum(axis=1))
                    best = np.lexsort((ids[some], distance))[:k]
                    found.append((np.full(len(best), query_id), ids[some][best], distance[best]))
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    # Every index block meets all queries.  The planner takes them for as small as one copy and would broadcast them all.
    by_block = lambda df: df.repartition(2 * n_blocks, "block").hint("merge")
    return (by_block(asking).join(by_block(indexed), "block").select("query_ids", "q", "ids", "v", "vector", "at", "begins").mapInPandas(find, result)
            .withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
