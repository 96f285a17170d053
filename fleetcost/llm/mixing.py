"""Mix sources to target weights by repeating documents a Poisson number of times.

Each source gets a target share of the mixed corpus.  The share divided by the source's
own share is the mean number of copies that each of its documents should have, its
repetition rate.  A document's number of copies is drawn by inverting the Poisson
distribution of that mean at a point that a hash of the document and the seed gives, so
the draw needs no random state and comes out the same when a task runs again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.shared import stored

#: Target shares are the sources' own shares to this power, so that small sources gain.
FLATTENING = 0.7
#: Means above this are drawn as a sum of equal parts; exp(-mean) stays well above zero.
MOST_MEAN = 16.0


def _uniform(*parts: Column) -> Column:
    """A number from 0 to below 1 from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of a Poisson variable for k = 0, 1, ... until what is left is below a double's precision."""
    last = math.ceil(MOST_MEAN + 12 * math.sqrt(MOST_MEAN) + 16)
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(last)), first, lambda acc, k: F.struct(
        (acc["p"] * mean / k).alias("p"),
        F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * mean / k)).alias("sums")))["sums"]


def repetition_rates(docs: DataFrame, source: str = "source", text: str = "text",
                     weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per source: its size in characters, its target share and ``rate``, the mean copies of its documents.

    ``weights`` gives target weights by source name and need not add up to 1; sources it
    does not name get none.  Without it, shares are flattened by ``FLATTENING``.  The
    mixed corpus has about the size of ``docs``.  A null source is a source of its own.
    A source without any text has rate 0, since no number of copies gives it a share.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(FLATTENING))
    else:
        if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
            raise ValueError("weights must not be negative and must not all be zero")
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.when(F.col("size") > 0, F.coalesce(F.try_element_at(named, F.col("source")), F.lit(0.0))).otherwise(0.0)
    sizes = stored(sizes.withColumn("weight", weight.cast("double")), "source-sizes")
    totals = sizes.agg(F.sum("weight").alias("all_weight"), F.sum("size").alias("all_size"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    # One row of totals meets each source.
    return sizes.join(F.broadcast(totals)).select(
        "source", "size", share.alias("share"),
        F.when(F.col("size") > 0, share * F.col("all_size") / F.col("size")).otherwise(0.0).alias("rate"))


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        weights: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated by its drawn number of copies, in a global random order.

    Adds ``copy_no`` (from 1) and ``copies``, in place of columns of these names.  Rows that repeat id and text draw alike.
    An empty table gives an empty one.
    """
    docs = docs.drop("copies", "copy_no", "_source", "_document", "_parts", "_sums", "_place")
    rates = repetition_rates(docs, source, text, weights)
    parts = F.greatest(F.ceil(F.col("rate") / MOST_MEAN), F.lit(1)).cast("int")
    draws = stored(rates.select(F.xxhash64(F.lit("source"), "source").alias("_source"), parts.alias("_parts"),
                                _cumulative(F.col("rate") / parts).alias("_sums")), "source-rates")
    document = F.xxhash64(F.lit(seed), doc_id, text)
    copies = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, part: n + F.size(
        F.filter("_sums", lambda p: p <= _uniform(F.col("_document"), part))))
    drawn = (docs.withColumn("_source", F.xxhash64(F.lit("source"), source)).withColumn("_document", document)
             .join(draws, "_source").withColumn("copies", copies).where("copies > 0"))
    repeated = drawn.select(*docs.columns, "copies", "_document",
                            F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no"))
    placed = repeated.withColumn("_place", F.xxhash64(F.lit("place"), "_document", "copy_no"))
    return (placed.repartition("_place").sortWithinPartitions("_place")
            .select(*docs.columns, "copies", "copy_no"))
