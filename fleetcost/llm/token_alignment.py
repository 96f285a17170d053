"""Align the tokens that two tokenizers make of the same text, however long it is.

Two token sequences of one text are cut into *groups* at the byte offsets where tokens of both end.
Two tokens are *linked* if their bytes overlap; how often a link occurs in the whole corpus tells
which token of one vocabulary corresponds to which of the other.

Both tokenizers begin a new token at a single space between two other characters.  Between such
places, text can be encoded and aligned by itself, and what was found for a stretch is remembered.
So any piece of a text gives a *fragment*: an open beginning before its first such place, closed
groups, and an open end after its last one.  Fragments join associatively: the open end of one and the
open beginning of the next are closed together.  Very long texts are therefore cut at any place
into pieces that are aligned in different tasks, and joined in a tree of shuffles.

Links are looked up per *block* of some hundred texts, which each name a pair of tokens once.  A pair
that nearly every text holds thus meets its corpus-wide count once per block.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, count
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fleetcost.llm.byte_pieces import SPLIT_PATTERN
from fleetcost.llm.shared import by_size, stored

#: Characters of a text that are aligned in one task; longer texts are cut.
PIECE_CHARS = 50_000
#: Fragments that are joined in one task.
FAN_IN = 16
#: Characters in stretches of text that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Stretches that are encoded together.
TOGETHER = 10_000
_SHIFT = 32

#: Special tokens of byte-level vocabularies.
SPECIAL = re.compile(r"<\|\w+\|>")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_CLOSED = "n_a bigint, n_b bigint, n_groups bigint, same boolean, token_groups string, links array<bigint>"


class Closed(NamedTuple):
    """Aligned tokens of a stretch of text that begins and ends with a group."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    same: bool = True  #: whether the tokens' bytes are those of the text
    token_groups: str = ""  #: ``a1,a2|b1;a3|b2,b3;``
    links: bytes = b""  #: linked pairs of ids as 64-bit numbers


class Fragment(NamedTuple):
    """A piece of text: open beginning, closed groups, open end.  Without an end, all of it is open."""

    first: str
    closed: Closed = Closed()
    last: str | None = None


def together(parts: list[Closed]) -> Closed:
    """Neighbouring stretches as one."""
    if not parts:
        return Closed()
    a, b, groups, same, text, links = zip(*parts)
    return Closed(sum(a), sum(b), sum(groups), all(same), "".join(text), b"".join(links))


class Aligner:
    """Aligns texts by a byte-level BPE vocabulary (a) and a sentencepiece model (b)."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        vocabulary = json.loads(byte_level_json)["model"]["vocab"]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # The alphabet has a printable character for each byte: its own where it has one, else those from 256 on.
        own = [x for x in range(256) if chr(x) in ByteLevel.alphabet()]
        byte_of = {chr(x): x for x in own} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in own)}
        # Ids rise in the order of merging, except for special tokens, which are ordinary text here.
        self.bytes_a = [bytes(map(byte_of.__getitem__, t)) for t in sorted(vocabulary, key=vocabulary.get) if not SPECIAL.fullmatch(t)]
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(self.bytes_a)}, special_tokens={})
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        self.names = [f"{i}{end}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for end in ",|;"]
        self.known: dict[str, Closed] = {}
        self.chars = 0

    def _align(self, texts: list[str], in_a: list[list[int]], in_b: list[list[int]]) -> Iterator[Closed]:
        """Align the tokens of many stretches at once, as if they were one text."""
        same = [b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == f" {t}".encode()
                for t, a, b in zip(texts, in_a, in_b)]
        in_a, in_b = list(compress(in_a, same)), list(compress(in_b, same))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (in_a, in_b))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Every place where some token ends closes exactly one link; where tokens of both end, a group.
        ends, both = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        links = a[np.searchsorted(ends_a, ends)] << _SHIFT | b[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        names = np.concatenate([3 * a + (both[group_a] == ends_a), 3 * b + 2 * (both[group_b] == ends_b)])
        names = names[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")]
        written = [self.names[i] for i in names.tolist()]
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (in_a, in_b))
        n_groups = np.diff(group_a[np.cumsum(n_a) - 1] + 1, prepend=0)
        to_name, to_link = np.cumsum(n_a + n_b), 8 * np.cumsum(n_a + n_b - n_groups)
        found, packed, name, link = zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), to_name.tolist(), to_link.tolist()), links.tobytes(), 0, 0
        for good in same:
            if not good:
                yield Closed(same=False)
                continue
            x, y, groups, next_name, next_link = next(found)
            yield Closed(x, y, groups, True, "".join(written[name:next_name]), packed[link:next_link])
            name, link = next_name, next_link

    def learn(self, stretches: Iterable[str]) -> None:
        """Align those of ``stretches``, which lie between cuts, that are not known yet."""
        wanted = set(stretches)
        fresh = [s for s in wanted if s not in self.known]
        if not fresh:
            return
        if self.chars > REMEMBERED:
            self.forget()
            fresh = list(wanted)
        for i in range(0, len(fresh), TOGETHER):
            some = fresh[i: i + TOGETHER]
            in_a = [self.a.encode_ordinary(f" {s}") for s in some]
            self.known |= zip(some, self._align(some, in_a, self.b.encode(some, num_threads=1)))
        self.chars += sum(map(len, fresh))
        gc.freeze()  # alignments hold no cycles, so the collector needn't walk them again and again

    def forget(self) -> None:
        self.known, self.chars = {}, 0

    def close(self, stretches: list[str]) -> list[Closed]:
        """The alignments of stretches that lie between cuts."""
        try:
            return [self.known[s] for s in stretches]
        except KeyError:
            self.learn(stretches)
            return [self.known[s] for s in stretches]

    def align_all(self, texts: list[str]) -> Iterator[Closed]:
        """The alignments of whole texts, each cut up once."""
        cut = [_CUT.split(t) if t else [] for t in texts]
        self.learn(chain.from_iterable(cut))
        return (together(self.close(stretches)) for stretches in cut)

    def fragment(self, text: str) -> Fragment:
        parts = _CUT.split(text)
        return Fragment(parts[0], together(self.close(parts[1:-1])), parts[-1]) if len(parts) > 1 else Fragment(text)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of the text of ``left`` followed by that of ``right``."""
        seam = _CUT.split((left.first if left.last is None else left.last) + right.first)
        first = seam.pop(0) if left.last is None else left.first
        last = right.last
        if last is None and seam:
            last = seam.pop()
        return Fragment(first, together([left.closed, *self.close(seam), right.closed]), last)

    def finish(self, whole: Fragment) -> Closed:
        """The alignment of a whole text, whose beginning and end are cuts.  An empty text has no tokens."""
        if whole.last is None:
            return self.close([whole.first])[0] if whole.first else Closed()
        first, last = self.close([whole.first, whole.last])
        return together([first, whole.closed, last])


@lru_cache(maxsize=1)
def _open(byte_level_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python worker, which later tasks find again with what it remembers."""
    return Aligner(byte_level_json, piece_model)


def _row(found: Closed) -> dict:
    """A finished text as a row.  One whose bytes some tokenizer changed has no tokens."""
    found = found if found.same else Closed(same=False)
    return found._asdict() | {"token_groups": found.token_groups[:-1], "links": np.frombuffer(found.links, np.int64)}


def _long_texts(texts: DataFrame, aligner, piece_chars: int) -> DataFrame:
    """``texts`` (key, text), all longer than a piece, aligned in pieces that are joined in a tree."""
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars).cast("int"))
    pieces = texts.select("key", "text", F.explode(starts).alias("piece")).select(
        "key", "piece", F.substr("text", F.col("piece") * piece_chars + 1, F.lit(piece_chars)).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, piece, text in batch.itertuples(index=False):
                yield as_row(key, piece, aligner().fragment(text))
        aligner().forget()

    def as_row(key: str, piece: int, found: Fragment) -> pd.DataFrame:
        return pd.DataFrame([found.closed._asdict() | {
            "key": key, "piece": piece, "first": found.first, "last": found.last, "links": np.frombuffer(found.closed.links, np.int64)}])

    def fragments(rows: pd.DataFrame) -> Iterator[Fragment]:
        for row in rows.sort_values("piece").to_dict("records"):
            closed = Closed(*[row[c] for c in Closed._fields[:-1]], np.asarray(row["links"], np.int64).tobytes())
            yield Fragment(row["first"], closed, None if pd.isna(row["last"]) else row["last"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        whole, *rest = fragments(rows)
        for fragment in rest:
            whole = aligner().join(whole, fragment)
        aligner().forget()
        return as_row(rows["key"].iloc[0], rows["piece"].min() // FAN_IN, whole)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, whole in zip(batch["key"], fragments(batch.assign(piece=range(len(batch))))):
                yield pd.DataFrame([_row(aligner().finish(whole)) | {"key": key}])
        aligner().forget()

    schema = f"key string, piece int, first string, last string, {_CLOSED}"
    found = stored(pieces.repartition("key", "piece").mapInPandas(cut, schema), "fragments")
    most = found.agg(F.max("piece")).first()[0] or 0
    while most:
        found = stored(found.groupBy("key", F.floor(F.col("piece") / FAN_IN)).applyInPandas(join, schema), "fragments")
        most //= FAN_IN
    return found.mapInPandas(finish, f"key string, {_CLOSED}")


def align(docs: DataFrame, byte_level_json: str, piece_model: bytes, doc_id: str = "doc_id", text: str = "text",
          piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The aligned tokens of each row's whole text by two vocabularies, a and b.

    ``byte_level_json`` and ``piece_model`` are the contents of a tokenizers and a sentencepiece file.
    Each text is encoded with a space before it, which b adds by itself.  Returns ``doc_id``; the
    numbers of tokens ``n_a`` and ``n_b``; ``n_groups``; ``token_groups``, their ids as
    ``a1,a2|b1;a3|b2,b3``; ``links``, all linked pairs, as a * 2^32 + b; and ``block``, which names
    some rows that are best looked up together.  Texts that are null or empty, or whose bytes one of
    the vocabularies can't give back, have no tokens.  Rows may repeat; other columns are left out.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))
    kind = docs.schema[doc_id].dataType.simpleString()

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _open(*files.value)
        part_no = count((TaskContext.get().partitionId() + 1) << 32)
        for batch in batches:
            done = 0
            for part in by_size(batch["text"].fillna("").tolist(), PIECE_CHARS * FAN_IN):
                found = pd.DataFrame([*map(_row, aligner.align_all(part))])
                yield found.assign(id=batch["id"].iloc[done: done + len(part)].to_numpy(), block=next(part_no))
                done += len(part)
        aligner.forget()  # the worker stays, and later stages need its memory

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    short = rows.where(~is_long).mapInPandas(whole, f"id {kind}, {_CLOSED}, block bigint")
    long = rows.where(is_long).withColumn("key", F.sha2("text", 256))
    joined = _long_texts(long.select("key", "text").dropDuplicates(["key"]), lambda: _open(*files.value), piece_chars)
    long = long.drop("text").join(joined, "key").drop("key").withColumn("block", -1 - F.monotonically_increasing_id())
    return short.unionByName(long).drop("same").withColumnRenamed("id", doc_id)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each linked pair occurs in ``aligned``, per block: ``block``, ``link``, ``links``, and whether
    no other token of vocabulary a is linked more often to the same token of b (``best``)."""
    used = stored(aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").count(), "links")
    totals = used.groupBy("link").agg(F.sum("count").alias("links")).withColumn("b", F.col("link") % (1 << _SHIFT))
    most = totals.groupBy("b").agg(F.max("links").alias("most"))
    totals = totals.join(most, "b").select("link", "links", (F.col("links") == F.col("most")).alias("best"))
    return used.select("block", "link").join(totals, "link")


def link_strength(aligned: DataFrame, doc_id: str = "doc_id", kept: Iterable[str] = ("n_a", "n_b", "n_groups")) -> DataFrame:
    """Per row of ``aligned``: ``doc_id``, the columns ``kept``, its number of links ``n_links``, how many of them are
    their b token's most frequent one (``n_best``), and the sum of their corpus-wide counts (``count_sum``).

    ``aligned`` is read more than once, so it must be stored.
    """
    names = [doc_id, *kept]

    def look_up(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("link")
        sizes = rows["links"].map(len).to_numpy()
        links = np.concatenate([np.zeros(0, np.int64), *rows["links"]]).astype(np.int64)
        at = np.searchsorted(known["link"].to_numpy(), links)
        ends = np.cumsum(sizes)

        def summed(column: str) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(known[column].to_numpy(np.int64)[at])])
            return sums[ends] - sums[ends - sizes]

        return rows[names].assign(n_links=sizes, n_best=summed("best"), count_sum=summed("links"))

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in names)
    return aligned.select(*names, "block", "links").groupBy("block").cogroup(link_counts(aligned).groupBy("block")).applyInPandas(
        look_up, f"{fields}, n_links bigint, n_best bigint, count_sum bigint")
