"""Tell the language of texts by the nearest of several centroids per language.

A text is a vector of character n-gram counts, damped, weighted by inverse document
frequency and scaled to length 1.  Each language is described by a few centroids, found by
clustering its sample texts, since one language holds several kinds of text.  A text gets
the language of the centroid with the greatest cosine.  It is marked as rejected when it
is further from that centroid than nearly all of the centroid's own texts were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.letters import letter_codes
from fleetcost.llm.shared import by_size

DIMENSIONS = 4096
#: Sample texts per language that centroids are fitted on. Document frequencies cover all texts.
SAMPLE = 400
CENTROIDS = 3
#: A text this much further away than the furthest hundredth of a centroid's own texts is rejected.
TOLERANCE = 2.0
UNKNOWN = "und"


def count_vectors(texts: list[str]) -> np.ndarray:
    """Counts of hashed letter n-grams of length 1 to 3, word ends included, one row per text."""
    codes, begins = letter_codes(texts)
    padded = np.concatenate([codes, np.zeros(2, np.uint32)])
    one, two = codes, padded[1:-1]
    three = np.where(two == 0, np.uint32(0), padded[2:])  # nothing beyond the end of a word
    full = codes != 0
    hashed = []
    for n, value in enumerate((one, one * np.uint32(31) + two, (one * np.uint32(31) + two) * np.uint32(31) + three), 1):
        value = (value + np.uint32(n)) * np.uint32(0x9E3779B1)
        hashed.append(((value ^ (value >> np.uint32(15))) % np.uint32(DIMENSIONS)).astype(np.int64))
    out = np.empty((len(texts), DIMENSIONS), np.float32)
    for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
        inside = full[a:b]
        out[i] = sum(np.bincount(h[a:b][inside], minlength=DIMENSIONS) for h in hashed)
    return out


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped, weighted and scaled to length 1; rows without n-grams stay 0."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


@dataclass
class Model:
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray  # of each centroid
    least: np.ndarray  # cosine below which a text is too far from the centroid

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, cosine with its nearest centroid, and whether that is too far."""
        parts = []
        for part in by_size(texts):
            near = unit_vectors(count_vectors(part), self.idf) @ self.centroids.T
            best = near.argmax(axis=1)
            cosine = near[np.arange(len(part)), best]
            parts.append(pd.DataFrame({"lang": self.languages[best], "score": np.clip(cosine, 0, 1).astype(float),
                                       "rejected": cosine < self.least[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": [], "rejected": []})


def clusters(vectors: np.ndarray, most: int, random: np.random.Generator) -> np.ndarray:
    """Unit centroids of at most ``most`` clusters by cosine."""
    centroids = vectors[random.permutation(len(vectors))[:most]]
    for _ in range(15):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in range(len(centroids)) if (own == k).any()])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts hold each n-gram, over all of them; each task sends one small row per n-gram."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for part in by_size(batch["text"].tolist()):
                found += (count_vectors(part) > 0).sum(axis=0)
                n += len(part)
        yield pd.DataFrame({"dimension": np.arange(-1, DIMENSIONS), "n": np.append(n, found)})

    rows = texts.mapInPandas(count, "dimension int, n bigint").groupBy("dimension").agg(F.sum("n").alias("n")).toPandas()
    n = rows.set_index("dimension")["n"].reindex(range(-1, DIMENSIONS), fill_value=0).to_numpy()
    return n[1:], int(n[0])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", seed: int = 0) -> Model:
    """Learn centroids from texts with a language; rows without either are left out.

    At most ``SAMPLE`` texts a language, picked by a hash, are fitted on.  Only their
    n-gram counts reach the driver, so long texts do no harm.  If no row has a text with
    letters and a language, the model knows no language and calls every text ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null").where(
        F.rlike("text", F.lit(r"\p{L}")))
    frequency, n = _document_frequencies(rows.select("text"))
    idf = (np.log((1 + n) / (1 + frequency)) + 0.1).astype(np.float32)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    sample = rows.withColumn("h", F.xxhash64("text")).withColumn("place", place).where(F.col("place") <= SAMPLE)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [v.astype(np.uint32).tobytes() for part in by_size(batch["text"].tolist()) for v in count_vectors(part)]
            yield pd.DataFrame({"lang": batch["lang"].to_numpy(), "h": batch["h"].to_numpy(), "counts": counts})

    found = sample.select("lang", "h", "text").mapInPandas(vectors, "lang string, h bigint, counts binary").toPandas()
    if found.empty:
        return Model(idf, np.zeros((0, DIMENSIONS), np.float32), np.array([], dtype=object), np.zeros(0))
    centroids, languages, least = [], [], []
    random = np.random.default_rng(seed)
    for name, group in found.sort_values(["lang", "h"]).groupby("lang"):
        units = unit_vectors(np.stack([np.frombuffer(c, np.uint32) for c in group["counts"]]), idf)
        own = clusters(units, CENTROIDS, random)
        near = units @ own.T
        for k, centroid in enumerate(own):
            mine = near[near.argmax(axis=1) == k, k]
            centroids.append(centroid)
            languages.append(name)
            least.append(1 - TOLERANCE * (1 - (np.quantile(mine, 0.01) if len(mine) else 1.0)))
    return Model(idf, np.stack(centroids), np.array(languages, dtype=object), np.array(least))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``lang_rejected`` for the whole ``text``.

    A null text or one without a letter has language ``und`` and score 0 and is rejected.
    A rejected text still carries the nearest language.
    """
    if not len(model.languages):
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "lang_rejected": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some centroids, whatever the corpus

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.value.predict(batch.fillna("").tolist()).set_index(batch.index)

    known = F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))
    found = docs.withColumn("_found", nearest(F.col(text)))
    return found.withColumns({
        "lang_pred": F.when(known, F.col("_found.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("_found.score")).otherwise(0.0),
        "lang_rejected": F.when(known, F.col("_found.rejected")).otherwise(True)}).drop("_found")
