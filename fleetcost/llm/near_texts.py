"""Find near-duplicate texts with MinHash bands, odd sketches and a check on full shingle sets.

1. Each text gets its set of word shingles, a MinHash signature of it, and an *odd
   sketch*: the signature's values are thrown into a bitmap that keeps only the parity of
   each bit.  Equal values cancel out, so the number of bits in the XOR of two sketches
   tells how many signature values differ, most precisely when few do.  A second bitmap does
   the same with the set itself: two sets differ in at least as many shingles as these bits,
   which settles almost every pair of short texts.
2. Texts with equal sets form a class; from here on classes are compared, not copies.
3. Signatures are cut into bands.  Classes that agree in a band are candidates, but only
   against the two *hubs* of their bucket: if both of two members are linked to a hub, they are
   in one component whether or not they resemble each other.  Two and four bands joined give
   smaller buckets of closer texts, whose members mostly are linked to their hubs.
4. Members of a bucket that are still in different components are compared with each
   other by their sketches, so no link that a bucket holds is lost.
5. Candidate pairs whose sketches allow the wanted similarity are confirmed on full sets.

A bucket never turns into all its pairs, and no bucket is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.components import components
from fleetcost.llm.shared import PART_CHARS, by_size, stored
from fleetcost.llm.shingles import mixed, shingle_sets

BANDS, ROWS = 20, 5  # a pair of similarity 0.85 is missed once in 100,000, one of 0.8 once in 2,500
SAMPLES = 256  # MinHash values in a sketch; the bands are cut from the first of them
SKETCH_WORDS = 12  # of 64 bits
#: Standard errors of the sketches' estimate that a candidate may fall short.
SLACK = 4.0

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty shingle sets, one row each."""
    low = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SAMPLES), np.uint32)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        out[:, i] = np.minimum.reduceat(low * factor + offset, starts)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature that also tells the bands apart."""
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(values), 1), np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(31) + values[:, i: BANDS * ROWS: ROWS])
    return keys.view(np.int64)


def joined_bands(keys: np.ndarray) -> np.ndarray:
    """Hashes of two and of four neighbouring bands together."""
    pairs = mixed(keys.view(np.uint64)[:, ::2] * np.uint64(31) + keys.view(np.uint64)[:, 1::2])
    return np.hstack([pairs, mixed(pairs[:, ::2] * np.uint64(37) + pairs[:, 1::2])]).view(np.int64)


def _parities(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each of ``rows`` rows a bitmap, as 64-bit words, of the bits that an odd number of its hashes falls on."""
    bits = SKETCH_WORDS * 64
    at = (hashes % np.uint64(bits)).astype(np.int64) + row * bits
    odd = (np.bincount(at.ravel(), minlength=rows * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(-1, SKETCH_WORDS)


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """Parity bitmaps of signatures."""
    sample = np.arange(values.shape[1], dtype=np.uint64) << np.uint64(32)
    return _parities(mixed(sample + values), np.arange(len(values))[:, None], len(values))


def set_parities(sets: list[np.ndarray]) -> np.ndarray:
    """Parity bitmaps of whole shingle sets."""
    return _parities(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]), len(sets))


def most_odd_bits(similarity: float) -> int:
    """Bits in which sketches of sets that are at least so similar differ at most, but for rare accidents."""
    n, bits = SAMPLES, SKETCH_WORDS * 64
    differing = n * (1 - similarity) + SLACK * np.sqrt(n * similarity * (1 - similarity))
    mean = bits / 2 * (1 - (1 - 2 / bits) ** (2 * differing))
    return int(np.ceil(mean + SLACK / 2 * np.sqrt(mean) / 2))


def _row(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def _sketched(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    kind = docs.schema[doc_id].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for part in by_size(batch["text"].fillna("").tolist()):
                rows = batch.iloc[done: done + len(part)]
                done += len(part)
                sets = shingle_sets(part)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                out = rows[["id", "row"]].assign(n_shingles=sizes)
                for c in ("class", "bands", "joined", "sketch"):
                    out[c] = pd.Series([None] * len(out), index=out.index, dtype=object)
                if len(full):
                    some = [sets[i] for i in full]
                    values = signatures(some)
                    names = [np.array([s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)]).tobytes()
                             for s in some]
                    keys = band_keys(values)
                    for c, found in (("class", names), ("bands", list(keys)), ("joined", list(joined_bands(keys))),
                                     ("sketch", list(np.hstack([odd_sketches(values), set_parities(some)])))):
                        column = np.full(len(out), None, dtype=object)
                        column[full] = pd.Series(found, dtype=object).to_numpy()
                        out[c] = column
                yield out

    return docs.select(F.col(doc_id).alias("id"), _row(doc_id, text).alias("row"), F.col(text).alias("text")).mapInPandas(
        sketch, f"id {kind}, row bigint, n_shingles bigint, class binary, bands array<bigint>, joined array<bigint>, sketch array<bigint>")


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (a, b) of classes whose full shingle sets are similar enough."""
    hundredths = round(similarity * 100)
    rows = classes.select("class", "row")
    named = (pairs.join(rows.toDF("a", "row_a"), "a").join(rows.toDF("b", "row_b"), "b"))
    wanted = named.select(F.col("row_a").alias("row")).union(named.select("row_b")).distinct()
    texts = stored(texts.join(wanted, "row", "left_semi").dropDuplicates(["row"]), "candidate-texts")
    full = named.join(texts.toDF("row_a", "text_a"), "row_a").join(texts.toDF("row_b", "text_b"), "row_b")

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good, done = [], 0
            sizes = batch["text_a"].str.len() + batch["text_b"].str.len()
            for _, part in batch.groupby((sizes.cumsum() // PART_CHARS).to_numpy()):
                done = len(part)
                sets = shingle_sets([*part["text_a"], *part["text_b"]])
                for a, b in zip(sets[:done], sets[done:]):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    good.append(100 * both >= hundredths * (len(a) + len(b) - both))
            yield batch.loc[good, ["a", "b"]]

    return full.select("a", "b", "text_a", "text_b").mapInPandas(confirm, "a binary, b binary")


def _may_be_near(a: str, b: str, similarity: float) -> Column:
    """Whether the sketches and set sizes of two classes allow ``similarity``; written out so that it compiles to a few machine instructions."""
    def differing(words: range) -> Column:
        return sum((F.bit_count(F.col(f"{a}{i}").bitwiseXOR(F.col(f"{b}{i}"))) for i in words), F.lit(0))

    hundredths = round(similarity * 100)
    most = (100 - hundredths) * (F.col(f"{a}_size") + F.col(f"{b}_size"))
    return (((100 + hundredths) * differing(range(SKETCH_WORDS, 2 * SKETCH_WORDS)) <= most)
            & (differing(range(SKETCH_WORDS)) <= most_odd_bits(similarity)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.85) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when the Jaccard similarity of their shingle sets, to a hundredth, is at least
    ``similarity``.  ``component_id`` is the smallest id that a chain of links reaches;
    ``kept`` marks the document that has that id.  A text without words, or null, has no
    shingles and is linked with nothing.  Rows may repeat, and ids may repeat or be null; of
    different texts with that id one is kept.
    """
    return _grouped(docs, doc_id, text, similarity).drop("row").withColumnRenamed("id", doc_id)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.85) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, and one of rows that repeat both id and text."""
    found = stored(_grouped(docs, doc_id, text, similarity).select(F.col("row").alias("_row"), "kept"), "near-duplicates")
    kept = docs.withColumn("_row", _row(doc_id, text)).join(found.where("not kept").select("_row").distinct(), "_row", "left_anti")
    repeated = stored(found.where("kept").groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates([doc_id, text])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def _grouped(docs: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    """The result of ``near_duplicates`` with ``id`` for the id, and ``row``, which names id and text together."""
    texts = docs.select(_row(doc_id, text).alias("row"), F.col(text).alias("text"))
    sketched = stored(_sketched(docs, doc_id, text), "sketches")
    classes = stored(sketched.where("n_shingles > 0").groupBy("class").agg(
        F.min("row").alias("row"), F.first("bands").alias("bands"), F.first("joined").alias("joined"), F.first("sketch").alias("sketch"),
        F.first("n_shingles").alias("size")), "classes")
    sketches = classes.select("class", "size", *[F.col("sketch")[i].alias(f"s{i}") for i in range(2 * SKETCH_WORDS)])
    sketch_of = lambda name: [F.col("size").alias(f"{name}_size"), *[F.col(f"s{i}").alias(f"{name}{i}") for i in range(2 * SKETCH_WORDS)]]
    side = lambda name: sketches.select(F.col("class").alias(name), *sketch_of(name))
    near = _may_be_near("a", "b", similarity)

    def buckets(bands: str) -> DataFrame:
        members = classes.select("class", F.explode(bands).alias("band"))
        hubs = members.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub < last")
        return members.join(hubs, "band")

    members = stored(buckets("bands"), "buckets")
    spokes = members.unionByName(buckets("joined")).select(F.col("class").alias("a"), F.explode(F.array("hub", "last")).alias("b"))
    spokes = spokes.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    spokes = spokes.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b")
    links = stored(_confirmed(spokes, classes, texts, similarity), "links")

    # What is left: members that the hubs have not brought together.
    roots = components(links).toDF("class", "root")
    members = members.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    split = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rest = stored(members.join(split.select("band"), "band", "left_semi").join(sketches, "class"), "unsettled")
    hub_roots = rest.where("class = hub").select("band", F.col("root").alias("hub_root"))
    rest = rest.join(hub_roots, "band").withColumn("outside", F.col("root") != F.col("hub_root")).drop("hub_root")
    named = lambda name: rest.select("band", F.col("class").alias(name), F.col("root").alias(f"root_{name}"), F.col("outside").alias(
        f"outside_{name}"), (F.col("class") == F.col("hub")).alias(f"hub_{name}"), *sketch_of(name))
    # Members outside the hub's component meet all others but the hub, once for each pair.
    pairs = named("a").where("outside_a").join(named("b").where("not hub_b"), "band").where(
        (F.col("root_a") != F.col("root_b")) & (~F.col("outside_b") | (F.col("a") < F.col("b"))) & near)
    more = _confirmed(pairs.select("a", "b").distinct(), classes, texts, similarity)
    roots = components(links.union(more)).toDF("class", "root")

    grouped = sketched.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    place = F.struct(F.isnull("id").alias("unnamed"), "id", "row")
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min(place).alias("lowest"))
    return (grouped.join(lowest, "root", "left").withColumn("lowest", F.coalesce("lowest", place))
            .select("id", "row", "n_shingles", F.col("lowest.id").alias("component_id"), (F.col("row") == F.col("lowest.row")).alias("kept")))
