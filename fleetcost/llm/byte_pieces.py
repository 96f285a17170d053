"""Byte-level BPE on sentencepiece: encode texts to token ids and decode ids to bytes.

A byte-level vocabulary is a list of byte strings with ranks; merging always takes
the adjacent pair whose joined bytes have the lowest rank.  sentencepiece merges the
pair with the highest score, so a sentencepiece model whose pieces are the same byte
strings, scored by negative rank, gives the same segmentation.  The model is
serialised here straight from the rank file: byte ``b`` is written as the character
with code point ``b``, or 256 for 0, which pieces may not hold; text is not normalised, and piece
``i`` is the token of rank ``i``, so piece ids are token ids.

Texts are cut into pre-tokens first and each is encoded by itself; decoding maps
pieces back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.shared import by_size

#: How texts are cut into pre-tokens: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks of text a worker remembers before it starts afresh.
REMEMBERED = 300_000

_SPACES_TOGETHER = regex.compile(r"\s |^ | \s| $")


def _field(number: int, kind: int, payload: bytes) -> bytes:
    """One protobuf field; kind 2 is preceded by its length."""
    head = _varint(number << 3 | kind)
    return head + (_varint(len(payload)) if kind == 2 else b"") + payload


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def characters_of(data: bytes) -> str:
    """Bytes as the characters that stand for them in pieces."""
    return data.decode("latin-1").replace("\0", "\u0100")


def read_ranks(lines: Iterable[bytes]) -> list[bytes]:
    """Tokens in rank order from lines of ``<base64 bytes> <rank>``.

    Raises ValueError unless the ranks are 0, 1, 2, ... and every single byte is a token.
    """
    ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
    tokens = [ranks.get(i, b"") for i in range(len(ranks))]
    if not all(tokens) or len({x for x in tokens if len(x) == 1}) != 256:
        raise ValueError("ranks must be 0, 1, 2, ... and cover all 256 single bytes")
    return tokens


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks.

    The unknown piece that sentencepiece insists on comes last; no text reaches it,
    since every byte is a piece.
    """
    unknown, bpe = 2, 2
    pieces = [_field(1, 2, characters_of(t).encode()) + _field(2, 5, struct.pack("<f", -rank))
              for rank, t in enumerate(tokens)]
    pieces.append(_field(1, 2, b"<unk>") + _field(2, 5, struct.pack("<f", 0)) + _field(3, 0, _varint(unknown)))
    trainer = _field(3, 0, _varint(bpe)) + _field(40, 0, _varint(len(tokens)))
    # No dummy prefix, no removal and no escaping of white space.
    normalizer = _field(1, 2, b"identity") + b"".join(_field(n, 0, b"\0") for n in (3, 4, 5))
    return b"".join(_field(1, 2, p) for p in pieces) + _field(2, 2, trainer) + _field(3, 2, normalizer)


class Codec:
    """Encodes texts to ids and decodes ids to bytes with one sentencepiece model.

    A single space between two other characters always begins a pre-token, so texts are
    cut there and the tokens of each such chunk are remembered.
    """

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern)
        self.unknown = self.pieces.unk_id()
        self.tokens = {self.pieces.id_to_piece(i): i for i in range(self.unknown)}
        self.bytes_of = [piece.replace("\u0100", "\0").encode("latin-1") for piece in self.tokens]
        # By chunk: a string stands for itself after a space, a tuple for the string in it.
        self.known: dict[str | tuple[str], bytes] = {}

    def _chunks(self, text: str) -> list[str | tuple[str]]:
        if _SPACES_TOGETHER.search(text):
            return [(p,) for p in self.split.findall(text)]
        first, *rest = text.split(" ")
        return [(first,), *rest]

    def _merge(self, pre_tokens: set[str]) -> dict[str, list[int]]:
        """The ids of each pre-token."""
        written = {p: characters_of(p.encode()) for p in pre_tokens}
        # A pre-token that is itself a token is that token, even if merging would stop short of it.
        ids = {p: [self.tokens[w]] for p, w in written.items() if w in self.tokens}
        rest = [p for p in written if p not in ids]
        return ids | dict(zip(rest, self.pieces.encode([written[p] for p in rest], num_threads=1)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cut = [self._chunks(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        fresh = list({c for chunks in cut for c in chunks if c not in self.known})
        pre_tokens = [self.split.findall(c[0] if isinstance(c, tuple) else " " + c) for c in fresh]
        ids = self._merge({p for ps in pre_tokens for p in ps})
        for chunk, ps in zip(fresh, pre_tokens):
            self.known[chunk] = array("i", [i for p in ps for i in ids[p]]).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.intc) for chunks in cut]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def _open(model: bytes) -> Codec:
    """The codec of this Python worker, which later tasks find again with what it remembers."""
    return Codec(model)


def _shared_model(spark, ranks_path: str):
    """The serialised model as a broadcast.

    The rank file is read by Spark, so it may lie in any store; the model that is
    sent to the tasks is about a megabyte and depends on the vocabulary alone.
    """
    lines = [bytes(row.value, "ascii") for row in spark.read.text(ranks_path).collect()]
    return spark.sparkContext.broadcast(model_bytes(read_ranks(lines)))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` added as array column ``ids``.

    With ``decoded``, the ids are decoded again at once and their bytes added under that name.
    A null or empty text has no tokens.  Special-token strings are ordinary text.
    Columns of ``docs`` that are named like the new ones are replaced.
    """
    model = _shared_model(docs.sparkSession, ranks_path)

    @F.pandas_udf("ids array<int>, decoded binary")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _open(model.value)
        for batch in batches:
            for part in by_size(batch.fillna("").tolist()):  # each part leaves the worker at once
                found = codec.encode(part)
                back = [codec.decode(x.tolist()) if decoded else None for x in found]
                yield pd.DataFrame({"ids": pd.Series(found, dtype=object), "decoded": pd.Series(back, dtype=object)})

    found = docs.withColumn("_tokens", tokens(F.col(text))).withColumn(ids, F.col("_tokens.ids"))
    return (found.withColumn(decoded, F.col("_tokens.decoded")) if decoded else found).drop("_tokens")


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the token ids stand for added as binary column ``decoded``."""
    model = _shared_model(encoded.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def token_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _open(model.value)
        for batch in batches:
            yield pd.Series([codec.decode(() if x is None else x.tolist()) for x in batch], dtype=object)

    return encoded.withColumn(decoded, token_bytes(F.col(ids)))
