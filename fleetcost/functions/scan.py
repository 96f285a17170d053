"""Ordered scans that stay parallel when one key holds a large share of the rows.

A per-key running value (row number, running sum, last non-null value, next
row's value) is normally a window partitioned by the key.  That puts every row
of a key in one task, and one shared cluster can hold a third of all events.

``ordered_scan`` splits the rows of such busy keys into buckets of a coarse, monotone
function of the order (a time bucket), scans each (key, bucket) group with a
local window, then carries state between buckets through a per-(key, bucket)
summary.  All other keys are one group each and need no summary, so it stays far
smaller than the rows however many keys there are.  The carried summary joins back
on (key, bucket), the partitioning the rows already have, so only the small side moves.

``global_positions`` numbers rows 1, 2, ... in one global order without a
single-partition window: a range exchange splits the order into balanced
partitions and a broadcast table of per-partition counts, bounded by the
partition count, gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.sources.store import stored_copy

Spec = Sequence[tuple[str, Column]]

#: Keys with at most so many rows are scanned in one piece.
WHOLE_KEY = 10_000
#: The bucket of all rows of such a key.
_WHOLE = -(1 << 62)
#: Rows that one task sorts at once.  The windows of a scan together hold each row several times.
TASK_ROWS = 250_000


def in_tasks(df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about so many ``rows``, dealt by ``columns`` so that a task gets about ``TASK_ROWS`` of them.

    Left alone, partitions are merged by their compressed size.  Short or repetitive rows then come
    by the million into one task, and its sorts outgrow the memory.
    """
    spark = df.sparkSession
    tasks = -(-rows // TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:  # merging leaves at least a partition per core
        return df
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *columns)


def in_buckets(df: DataFrame, keys: Sequence[str], bucket: Column, key_filter: DataFrame | None = None,
               counted: DataFrame | None = None) -> DataFrame:
    """``df`` with the group of each row that ``ordered_scan`` scans in one piece as ``_b``.

    Scans that follow each other on its rows shuffle them only once.  Rows without a key or a bucket
    are left out, as are keys that ``key_filter`` lacks when it is given.  ``df`` is written down first,
    since its rows are also counted per key.  Where ``df`` comes almost straight from a table, ``counted``
    gives rows that are cheaper to count: at least those of ``df``, with the columns of key and bucket.
    """
    keys = list(keys)
    placed = lambda rows: rows.withColumn("_at", bucket.cast("bigint")).dropna(subset=[*keys, "_at"])
    rows = stored_copy(placed(df), "scan") if counted is None else placed(df)
    counted = rows if counted is None else placed(counted)
    counts = stored_copy(counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "key-rows")
    # At most one key for every WHOLE_KEY rows.
    busy = F.broadcast(counts.where(F.col("_n") > WHOLE_KEY).select(*keys, F.lit(True).alias("_busy")))
    grouped = rows.join(busy, keys, "left").select(*df.columns, F.when(F.col("_busy"), F.col("_at")).otherwise(F.lit(_WHOLE)).alias("_b"))
    grouped = in_tasks(grouped, [*keys, "_b"], counts.agg(F.sum("_n")).first()[0] or 0)
    if key_filter is None:
        return grouped
    buckets = F.broadcast(counted.join(busy, keys).groupBy(*keys).agg(F.collect_set("_at").alias("_all")))
    wanted = key_filter.select(*keys).join(buckets, keys, "left").select(*keys, F.explode(F.coalesce("_all", F.array(F.lit(_WHOLE)))).alias("_b"))
    # A semi join would be moved before the dealing, and the rows shuffled for each of the two.
    # Merged, since rows that compress well could be broadcast instead of the keys.
    return grouped.join(wanted.distinct().hint("merge"), [*keys, "_b"]).select(*grouped.columns)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column | None,
    order: Sequence[Column | str],
    *,
    index: str | None = None,
    sums: Spec = (),
    lasts: Spec = (),
    last_befores: Spec = (),
    first_befores: Spec = (),
    maxes: Spec = (),
    max_befores: Spec = (),
    leads: Spec = (),
    nexts: Spec = (),
    key_filter: DataFrame | None = None,
) -> DataFrame:
    """Add running columns computed over the rows of each key in ``order``.

    ``bucket`` must not decrease along ``order`` within a key, and ``order``
    must order the rows of a key totally.  Without a bucket, ``df`` comes from
    ``in_buckets`` or from a scan of such rows, and its column ``_b`` is kept.

    index         1-based position of the row within its key
    sums          running sum up to and including the row (NULL counts 0)
    lasts         last non-NULL value up to and including the row
    last_befores  last non-NULL value strictly before the row
    first_befores first non-NULL value strictly before the row
    maxes         running maximum up to and including the row
    max_befores   maximum strictly before the row
    leads         the value of the next row of the key (NULL for the last row)
    nexts         next non-NULL value strictly after the row
    key_filter    keep only keys present in this DataFrame
    """
    keys = list(keys)
    base = df if bucket is None else in_buckets(df, keys, bucket, key_filter)
    every = [*sums, *lasts, *last_befores, *first_befores, *maxes, *max_befores, *leads, *nexts]
    for out, expr in every:
        base = base.withColumn(f"_v_{out}", expr)

    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    local = base.withColumn("_rn", F.row_number().over(w))
    locals_ = []
    for out, _ in sums:
        locals_.append(F.sum(f"_v_{out}").over(upto).alias(f"_l_{out}"))
    for out, _ in lasts:
        locals_.append(F.last(f"_v_{out}", True).over(upto).alias(f"_l_{out}"))
    for out, _ in last_befores:
        locals_.append(F.last(f"_v_{out}", True).over(before).alias(f"_l_{out}"))
    for out, _ in first_befores:
        locals_.append(F.first(f"_v_{out}", True).over(before).alias(f"_l_{out}"))
    for out, _ in maxes:
        locals_.append(F.max(f"_v_{out}").over(upto).alias(f"_l_{out}"))
    for out, _ in max_befores:
        locals_.append(F.max(f"_v_{out}").over(before).alias(f"_l_{out}"))
    for out, _ in leads:
        locals_.append(F.lead(f"_v_{out}").over(w).alias(f"_l_{out}"))
    if nexts:  # read backwards: a frame that ends with the bucket would be gone through again for each row
        back = Window.partitionBy(*keys, "_b").orderBy(*[(F.col(c) if isinstance(c, str) else c).desc() for c in order])
        for out, _ in nexts:
            locals_.append(F.last(f"_v_{out}", True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_l_{out}"))
    local = local.select("*", *locals_)

    # Built from the plain rows, so each task shrinks its rows before the shuffle and nothing is sorted twice.
    place = F.struct(*order)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for out, _ in sums:
        aggs.append(F.sum(f"_v_{out}").alias(f"_s_{out}"))
    for out, _ in [*lasts, *last_befores]:
        v = F.col(f"_v_{out}")
        aggs.append(F.max_by(v, F.when(v.isNotNull(), place)).alias(f"_s_{out}"))
    for out, _ in [*first_befores, *nexts]:
        v = F.col(f"_v_{out}")
        aggs.append(F.min_by(v, F.when(v.isNotNull(), place)).alias(f"_s_{out}"))
    for out, _ in [*maxes, *max_befores]:
        aggs.append(F.max(f"_v_{out}").alias(f"_s_{out}"))
    for out, _ in leads:
        aggs.append(F.min_by(f"_v_{out}", place).alias(f"_s_{out}"))
    summary = base.where(F.col("_b") != _WHOLE).groupBy(*keys, "_b").agg(*aggs)

    ws = Window.partitionBy(*keys).orderBy("_b")
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = [
        *keys, "_b", "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    ]
    for out, _ in sums:
        carried_cols.append(F.sum(f"_s_{out}").over(earlier).alias(f"_c_{out}"))
    for out, _ in [*lasts, *last_befores]:
        carried_cols.append(F.last(f"_s_{out}", True).over(earlier).alias(f"_c_{out}"))
    for out, _ in first_befores:
        carried_cols.append(F.first(f"_s_{out}", True).over(earlier).alias(f"_c_{out}"))
    for out, _ in [*maxes, *max_befores]:
        carried_cols.append(F.max(f"_s_{out}").over(earlier).alias(f"_c_{out}"))
    for out, _ in leads:
        carried_cols.append(F.lead(f"_s_{out}").over(ws).alias(f"_c_{out}"))
    later = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    for out, _ in nexts:
        carried_cols.append(F.last(f"_s_{out}", True).over(later).alias(f"_c_{out}"))
    carried = summary.select(*carried_cols)

    # The rows are already partitioned and sorted on (key, bucket) by the local
    # window, so a sort-merge join moves only the small carried summary;
    # adaptive execution may broadcast the summary when its measured size is small.
    joined = local.join(carried, [*keys, "_b"], "left")
    results = []
    if index:
        results.append((F.coalesce("_off", F.lit(0)) + F.col("_rn")).alias(index))
    for out, _ in sums:
        results.append((F.coalesce(F.col(f"_c_{out}"), F.lit(0)) + F.coalesce(F.col(f"_l_{out}"), F.lit(0))).alias(out))
    for out, _ in [*lasts, *last_befores, *nexts]:
        results.append(F.coalesce(F.col(f"_l_{out}"), F.col(f"_c_{out}")).alias(out))
    for out, _ in first_befores:
        results.append(F.coalesce(F.col(f"_c_{out}"), F.col(f"_l_{out}")).alias(out))
    for out, _ in [*maxes, *max_befores]:
        results.append(F.greatest(F.col(f"_l_{out}"), F.col(f"_c_{out}")).alias(out))
    for out, _ in leads:
        results.append(
            F.when(F.col("_rn") == F.col("_n"), F.col(f"_c_{out}")).otherwise(F.col(f"_l_{out}")).alias(out)
        )
    kept = [c for c in df.columns if c not in {out for out, _ in every} and c != index]
    return joined.select(*kept, *results)


def global_positions(df: DataFrame, order: Sequence[Column | str], out: str = "position",
                     start: int = 1) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in ``order`` (which must be total).

    Each row's partition and place in it are written down together with the row before
    anything is counted.  Planned twice, the range exchange could cut the order, and
    adaptive execution merge the partitions, in two different ways.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored_copy(
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_loc", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_mid"), "positions",
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    every_partition = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(every_partition), F.lit(0)).alias("_off"))
    # One row per shuffle partition: bounded by the partition count.
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_off") + F.col("_loc") + F.lit(start))
        .drop("_part", "_loc", "_off")
    )
