"""Corpus jobs over a folder of Parquet tables, one function per job.

Each takes the session and the folder and returns its whole result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm import (
    byte_pieces,
    chat_template,
    language,
    mixing,
    near_texts,
    near_vectors,
    periodic_runs,
    quality_rules,
    repeated_lines,
    surrogates,
    token_alignment,
    toxicity,
    vector_search,
)
from fleetcost.llm.shared import stored

TOXIC_FROM = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, kept from fitting to measure models on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def multilingual_ranks() -> str:
    """The rank file of the multilingual byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


def without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates.

    The key comes from ``$SURROGATE_KEY``; without it the surrogates are made with a key
    that is public, which hides nothing from those who know it.
    """
    key = os.environ.get("SURROGATE_KEY", "public example key").encode()
    return surrogates.replace_entities(_table(spark, sf_dir, "documents"), key)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return byte_pieces.encode(docs, multilingual_ranks(), decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one already has."""
    return repeated_lines.drop_repeated_lines(_table(spark, sf_dir, "documents"))


def balanced_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with its sources' shares flattened, small sources repeated, in random order."""
    return mixing.mix(_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a language."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _held_out())
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their word shingles."""
    return near_texts.near_duplicates(_table(spark, sf_dir, "documents"), similarity=0.85)


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model from those labelled documents that are not held out."""
    return toxicity.fit(docs.where(~_held_out()), labels)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, fitted_toxicity(docs, _table(spark, sf_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained-on text of every conversation, read back from its formatted text."""
    read = chat_template.read_back(chat_template.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained_on").cast("long").alias("loss_chars"), F.sha2(F.col("trained_on").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_duplicates(_table(spark, sf_dir, "embeddings"), cosine=0.95)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, and digests of all its runs and of its words without their repetition."""
    found = periodic_runs.find(docs).withColumn("best", F.get("runs", F.col("strongest")))
    milli = 1000 * F.col("best.length")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        ((milli - milli % F.col("best.period")) / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary correspond in every document."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligned = stored(token_alignment.align(
        _table(spark, sf_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (folder / "piece_bpe_32k.model").read_bytes()).withColumn("groups_sha256", F.when(
            F.col("n_groups") > 0, F.sha2(F.col("token_groups").cast("binary"), 256)).otherwise("")).drop("token_groups"), "aligned-tokens")
    return token_alignment.link_strength(aligned, kept=["n_a", "n_b", "n_groups", "groups_sha256"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are worth keeping by the weighed votes of quality rules, and the counts behind them."""
    measured = stored(quality_rules.measure(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text"), "text-measures")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
