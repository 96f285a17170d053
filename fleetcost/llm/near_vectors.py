"""Find near-duplicate embeddings with randomised-rotation binary codes and an exact check.

Vectors are scaled to length 1 and turned by a random rotation.  The signs of the turned
vector are its binary code; the *correction factor* stored with it is the inner product of
code and vector.  The inner product of one vector's code with another vector, divided by
the factor, is an unbiased estimate of the cosine of the two, and the factor also tells
how far off it may be.  Only where the estimate's upper confidence bound reaches the
threshold are the original vectors fetched and the cosine computed exactly.

Candidates share a bucket: the signs of further random directions, in several tables, so
many that a pair at the threshold is missed in all of them once in ``1 / MISSED``.
Buckets are cut into blocks of bounded size, and a pair of blocks is one piece of work, so
even a cluster that holds a third of all vectors is spread out.  Equal vectors are
compared once, as a class.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.components import components
from fleetcost.llm.shared import stored
from fleetcost.llm.vectors import lengths, matrix, usable

BUCKET = 512  # vectors that an average bucket holds
BLOCK = 1024  # vectors of one side of a piece of work, about
MISSED = 1e-4
#: Standard errors between an estimate and its confidence bounds.
CONFIDENCE = 5.0


@lru_cache(maxsize=16)
def rotation(size: int, number: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same for the same arguments."""
    q, r = np.linalg.qr(np.random.default_rng((size, number)).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def tables(n: int, cosine: float) -> tuple[int, int]:
    """Signs per bucket key, and tables, for ``n`` vectors and the least cosine."""
    signs = max(1, math.ceil(math.log2(max(2, n / BUCKET))))
    together = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - together))


def bucket_keys(units: np.ndarray, signs: int, n_tables: int) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    size = units.shape[1]
    turned = [units @ rotation(size, 1 + i) for i in range(-(-signs * n_tables // size))]
    bits = (np.concatenate(turned, axis=1)[:, : signs * n_tables] > 0).reshape(len(units), n_tables, signs)
    return (bits * (1 << np.arange(signs, dtype=np.int64))).sum(axis=2)


def codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes, correction factors, and the turned vectors as 8-bit levels with their step."""
    turned = units @ rotation(units.shape[1])
    signs = turned > 0
    factors = np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])
    steps = np.maximum(np.abs(turned).max(axis=1), 1e-300) / 127
    return np.packbits(signs, axis=1), factors, np.rint(turned / steps[:, None]).astype(np.int8), steps


def upper_bounds(code: np.ndarray, factor: np.ndarray, level: np.ndarray, step: np.ndarray) -> np.ndarray:
    """What the cosine of each pair is at most, but for rare accidents. Row: whose code, column: whose levels are used."""
    size = level.shape[1]
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = signs @ (level * step[:, None].astype(np.float32)).T / math.sqrt(size) / factor[:, None]
    spread = np.sqrt(np.maximum(1 - factor**2, 0) / max(1, size - 1)) / factor
    rounding = step * math.sqrt(size) / 2
    return estimate + CONFIDENCE * spread[:, None] + rounding[None, :] / factor[:, None]


def _pieces(members: DataFrame) -> DataFrame:
    """``members`` (table, bucket, node, ...) dealt to pieces of work: pairs of blocks of each bucket.

    Adds ``low`` and ``high``, the two blocks of the piece, and ``block``, the row's own.
    """
    sizes = members.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    sized = members.join(sizes, ["table", "bucket"]).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    own = sized.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop(
        "other", "blocks", "size")


def _across(piece: pd.DataFrame) -> np.ndarray:
    """The pairs that a piece has to look at: each once, and between its two blocks if it has two."""
    block = piece["block"].to_numpy()
    above = np.triu(np.ones((len(piece), len(piece)), bool), 1)
    return above if piece["low"].iat[0] == piece["high"].iat[0] else above & (block[:, None] != block[None, :])


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts all other vectors linked directly, copies included; ``component_id``
    is the smallest id that a chain of links reaches, and ``kept`` marks the vector that has it.
    Vectors that are null, zero or hold null or non-finite numbers are linked with
    nothing, and neither are vectors of different lengths.
    """
    node = F.when(usable(embedding), F.unhex(F.md5(F.array_join(F.col(embedding).cast("array<string>"), ",").cast("binary"))))
    rows = stored(vectors.select(F.col(vec_id).alias("id"), node.alias("node"), F.col(embedding).cast("array<double>").alias("v")), "vectors")
    classes = stored(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("v").alias("v")).withColumn("size", F.size("v")), "vector-classes")
    signs, n_tables = tables(classes.count(), cosine)

    def coded(batches):
        for batch in batches:
            for size, group in batch.groupby("size"):
                x = matrix(group["v"])
                units = x / lengths(x)
                keys, (code, factor, level, step) = bucket_keys(units, signs, n_tables), codes(units)
                yield pd.DataFrame({"node": group["node"], "keys": list(keys * 100_003 + size), "code": [c.tobytes() for c in code],
                                    "factor": factor, "level": [c.tobytes() for c in level], "step": step})

    coded_classes = stored(classes.select("node", "v", "size").mapInPandas(
        coded, "node binary, keys array<bigint>, code binary, factor double, level binary, step double"), "vector-codes")
    members = coded_classes.select("node", "code", "factor", "level", "step", F.posexplode("keys").alias("table", "bucket"))

    def possible(piece: pd.DataFrame) -> pd.DataFrame:
        arrays = [np.stack([np.frombuffer(b, kind) for b in piece[c]]) for c, kind in (("code", np.uint8), ("level", np.int8))]
        bounds = upper_bounds(arrays[0], piece["factor"].to_numpy(), arrays[1], piece["step"].to_numpy())
        open_pairs = _across(piece) & (np.minimum(bounds, bounds.T) >= cosine)
        return piece.loc[open_pairs.any(axis=0) | open_pairs.any(axis=1), ["table", "bucket", "low", "high", "block", "node"]]

    place = ["table", "bucket", "low", "high"]
    unsure = stored(_pieces(members).groupBy(*place).applyInPandas(
        possible, "table int, bucket bigint, low int, high int, block int, node binary"), "vector-candidates")
    fetched = unsure.join(classes.select("node", "copies", "v"), "node").join(coded_classes.select("node", "keys"), "node")

    def exact(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("node", ignore_index=True)
        x, keys = matrix(piece["v"]), np.stack(piece["keys"].to_numpy())
        units = x / lengths(x)
        a, b = np.nonzero(_across(piece) & (units @ units.T >= cosine))
        # A pair may meet in several tables; the first one counts it.
        first = (keys[a] == keys[b]).argmax(axis=1) == piece["table"].iat[0]
        a, b, copies = a[first], b[first], piece["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(piece)) + np.bincount(b, copies[a], len(piece))
        root, before = np.arange(len(piece)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, b, before[a])
            np.minimum.at(root, a, before[b])
        linked = links > 0
        return pd.DataFrame({"node": piece["node"], "root": piece["node"].to_numpy()[root], "links": links.astype(int)})[linked]

    found = stored(fetched.groupBy(*place).applyInPandas(exact, "node binary, root binary, links bigint"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).toDF("node", "root")
    grouped = (rows.select("id", "node").join(classes.select("node", "copies"), "node", "left").join(links, "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("component"))
    component = F.coalesce("component", "id")
    return grouped.join(lowest, "root", "left").select(
        F.col("id").alias(vec_id), (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
