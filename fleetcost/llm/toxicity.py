"""Score texts for toxicity from the character n-grams of their words.

A word's vector is the mean of the vectors of its character n-grams, word ends included,
so a misspelt or inflected word lies close to the ones it shares n-grams with even if it
was never seen.  The mean over the words of a passage goes through a linear softmax.
N-gram vectors and softmax are trained together, in numpy, on short passages of a bounded
sample of labelled texts.

A few words can make a long text toxic, so a text is not averaged as a whole: its score
is that of the bag of its ``TELLING_WORDS`` most toxic words, put on a probability scale
by a logistic curve that is fitted on the same sample.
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

BUCKETS = 1 << 17
N_GRAMS = (3, 4, 5)
WIDTH = 4
PASSAGE_WORDS = 30
TELLING_WORDS = 3
PASSAGE_STEPS, TELLING_STEPS = 8, 60
#: Labelled texts that the model is fitted on at most: toxic ones, and twice as many others.
SAMPLE = 800
#: Longer texts are scored like any other, but are not fitted on.
SAMPLE_TEXT_CHARS = 20_000


def n_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in order, where each word begins in them, and each text in the words.

    Both lists of beginnings have the end added.  Words are runs of letters.
    """
    codes, begins = letter_codes(texts)
    codes = np.pad(codes, (0, max(N_GRAMS)))
    letter = codes != 0
    first = np.flatnonzero(~letter[:-1] & letter[1:]) + 1
    last = np.flatnonzero(letter[:-1] & ~letter[1:]) + 2  # with the character after the word
    grams, places = [], []
    for n in N_GRAMS:
        inner = np.ones(len(codes) - n + 1, bool)
        value = np.full(len(codes) - n + 1, n, np.uint32)
        for i in range(n):
            part = slice(i, len(codes) - n + 1 + i)
            if 0 < i < n - 1:
                inner &= letter[part]
            value = (value ^ codes[part]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        at = np.flatnonzero(inner)
        grams.append(value[at] % np.uint32(BUCKETS))
        places.append(at)
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    # A short word has one n-gram at least: the one that begins before it.
    word_at = np.searchsorted(place[order], np.append(first - 1, len(codes)))
    return np.concatenate(grams)[order].astype(np.int64), word_at, np.searchsorted(first, begins)


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of each row of ``values``."""
    return np.stack([np.add.reduceat(row, begins) for row in values])


@dataclass
class Model:
    """What n-gram vectors and softmax come to for the toxic class, per n-gram, and the logistic curve."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def telling(self, texts: list[str]) -> np.ndarray:
        """The mean logit of each text's most toxic words; 0 without words."""
        out = []
        for part in by_size(texts):
            grams, words, begins = n_grams(part)
            logits = np.add.reduceat(self.weights[grams], words[:-1]) / np.diff(words) if len(grams) else np.zeros(0)
            for a, b in zip(begins[:-1], begins[1:]):
                top = np.partition(logits[a:b], -TELLING_WORDS)[-TELLING_WORDS:] if b - a > TELLING_WORDS else logits[a:b]
                out.append(top.mean() if b > a else 0.0)
        return np.array(out)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.telling(texts) + self.offset, -30, 30)))


class _Sample:
    """Texts as words, and distinct words as n-grams."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        name = np.random.default_rng(1).integers(1, 2**62, BUCKETS)
        seen: dict[int, int] = {}
        words, counts, new_grams = [], [], []
        for part in by_size(texts):
            grams, at, begins = n_grams(part)
            names = np.add.reduceat(name[grams], at[:-1]) if len(grams) else np.zeros(0, np.int64)
            distinct, first, where = np.unique(names, return_index=True, return_inverse=True)
            for n, k in zip(distinct.tolist(), first):
                if n not in seen:
                    seen[n] = len(seen)
                    new_grams.append(grams[at[k]: at[k + 1]].astype(np.int32))
            words.append(np.array([seen[n] for n in distinct.tolist()], np.int32)[where])
            counts.append(np.diff(begins))
        self.words, self.counts, self.toxic = np.concatenate(words), np.concatenate(counts), toxic.astype(int)
        self.gram_counts = np.array([len(g) for g in new_grams])
        self.buckets, self.grams = np.unique(np.concatenate(new_grams), return_inverse=True)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def passages(self) -> _Bags:
        """All words, in passages of even length."""
        pieces = np.maximum(1, np.round(self.counts / PASSAGE_WORDS)).astype(int) * (self.counts > 0)
        sizes = [n * (i + 1) // k - n * i // k for n, k in zip(self.counts, pieces) for i in range(k)]
        return _Bags(self, self.words, np.array(sizes), np.repeat(np.arange(len(pieces)), pieces))

    def telling(self, weights: np.ndarray) -> _Bags:
        """The most toxic words of each text as weights by n-gram have it."""
        logits = np.add.reduceat(weights[self.grams], _begins(self.gram_counts)) / self.gram_counts
        order = np.lexsort((-logits[self.words], self.text_of))
        rank = np.arange(len(order)) - np.repeat(_begins(self.counts), self.counts)
        sizes = np.minimum(self.counts, TELLING_WORDS)
        return _Bags(self, self.words[order[rank < TELLING_WORDS]], sizes[sizes > 0], np.flatnonzero(sizes))


def _begins(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class _Bags:
    """Bags of words with the way from n-grams to bags and back."""

    def __init__(self, sample: _Sample, words: np.ndarray, sizes: np.ndarray, text_of: np.ndarray):
        used, self.words = np.unique(words, return_inverse=True)
        counts = sample.gram_counts[used]
        at = np.repeat(_begins(sample.gram_counts)[used] - _begins(counts), counts) + np.arange(counts.sum())
        self.buckets, self.grams = np.unique(sample.grams[at], return_inverse=True)
        self.sizes, self.word_sizes = sizes.astype(np.float32), counts.astype(np.float32)
        self.bag_at, self.word_at = _begins(sizes), _begins(counts)
        by_word, by_gram = np.argsort(self.words, kind="stable"), np.argsort(self.grams, kind="stable")
        self.bag_of = np.repeat(np.arange(len(sizes)), sizes)[by_word]
        self.word_of = np.repeat(np.arange(len(used)), counts)[by_gram]
        self.words_at, self.grams_at = _begins(np.bincount(self.words)), _begins(np.bincount(self.grams))
        toxic = sample.toxic[text_of]
        self.target = np.stack([toxic == 0, toxic == 1]).astype(np.float32)
        # Each text weighs the same, and so do both classes.
        per_text = 1 / np.bincount(text_of)[text_of]
        self.share = (per_text / np.bincount(toxic, weights=per_text, minlength=2)[toxic] / 2).astype(np.float32)

    def slopes(self, vectors: np.ndarray, softmax: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        """How the loss changes with n-gram vectors, softmax and bias."""
        words = _sums(vectors[:, self.buckets][:, self.grams], self.word_at) / self.word_sizes
        bags = _sums(words[:, self.words], self.bag_at) / self.sizes
        logits = softmax @ bags + bias
        chance = np.exp(logits - logits.max(0))
        wrong = (chance / chance.sum(0) - self.target) * self.share
        to_words = _sums(((softmax.T @ wrong) / self.sizes)[:, self.bag_of], self.words_at) / self.word_sizes
        to_vectors = np.zeros_like(vectors)
        to_vectors[:, self.buckets] = _sums(to_words[:, self.word_of], self.grams_at)
        return [to_vectors, wrong @ bags.T, wrong.sum(1, keepdims=True)]


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Model:
    """Fit n-gram vectors, softmax and curve, first on all passages, then on each text's most toxic words.

    Without texts of both classes, or without words, all texts score as the one class there is.
    """
    toxic = np.asarray(toxic)
    if not (toxic.any() and (toxic == 0).any() and any(n_grams([t])[0].size for t in texts)):
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 30.0 if toxic.any() else -30.0)
    sample, random = _Sample(texts, toxic), np.random.default_rng(seed)
    state = [random.normal(0, 0.1, shape).astype(np.float32) for shape in ((WIDTH, len(sample.buckets)), (2, WIDTH))]
    state.append(np.zeros((2, 1), np.float32))
    means, squares = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    weights = lambda: (state[1][1] - state[1][0]) @ state[0]
    bags = sample.passages()
    for step in range(1, PASSAGE_STEPS + TELLING_STEPS + 1):
        if step > PASSAGE_STEPS and (step - PASSAGE_STEPS) % 5 == 1:
            bags = sample.telling(weights())
        for value, slope, mean, square in zip(state, bags.slopes(*state), means, squares):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    every = np.zeros(BUCKETS, np.float32)
    every[sample.buckets] = weights()
    return _with_curve(Model(every), texts, toxic)


def _with_curve(model: Model, texts: list[str], toxic: np.ndarray) -> Model:
    """Fit the logistic curve by Newton's method with a little shrinkage."""
    told = model.telling(texts)
    scale = told.std() or 1.0
    x, at = np.stack([told / scale, np.ones(len(told))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (chance - toxic) + 0.1 * at
        at -= np.linalg.solve((x * chance * (1 - chance)) @ x.T + 0.1 * np.eye(2), slope)
    return Model(model.weights, float(at[0] / scale), float(at[1]))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """Train on at most ``SAMPLE`` toxic and twice as many other texts of ``docs`` that ``labels`` marks.

    Texts are picked in the order of their hashes, so the pick is random but repeatable, and
    only hashes are shuffled for it.  A text that any label calls toxic counts as toxic.  Null
    labels and null or very long texts are not fitted on.
    """
    marked = labels.where(F.col(toxic).isNotNull()).groupBy(doc_id).agg(F.max((F.col(toxic) != 0).cast("int")).alias("toxic"))
    texts = docs.where(F.length(text) <= SAMPLE_TEXT_CHARS).select(doc_id, F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    once = texts.select(doc_id, "hash").join(marked, doc_id).groupBy("hash").agg(F.max("toxic").alias("toxic"))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy("hash"))
    # The fixed limit lets each task drop all but its first rows before the shuffle.
    picked = once.withColumn("place", place).where(F.col("place") <= 2 * SAMPLE).where(f"place <= {SAMPLE} * (2 - toxic)")
    # The sample's hashes are few whatever the corpus, so the texts themselves stay where they are.
    sample = texts.select("hash", "text").join(F.broadcast(picked), "hash").dropDuplicates(["hash"]).toPandas()
    sample = sample.sort_values(["toxic", "place"])
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic, from 0 to 1, for the whole ``text`` as column ``out``.

    Null and empty texts and those without letters get the score of a text with no telling words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # half a megabyte, whatever the corpus

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch.fillna("").tolist()), dtype=float)

    return docs.withColumn(out, toxicity(F.col(text)))
