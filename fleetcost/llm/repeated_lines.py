"""Remove passages that an earlier document, or an earlier place, already has.

A passage of at least ``min_words`` words that occurs at an earlier place (a smaller document,
or further up in the same one) is deleted, wherever in its lines it begins and ends.
A *run* is ``min_words`` words in a row.  Runs found at an earlier place cover exactly the passage:

1. Every word is hashed.  Some places are *anchors*, by their own words alone, so copies of a run
   hold the same anchors.  Every run holds one.
2. Runs with the same first anchor lie side by side.  They make a *block*, which two hashes describe.
3. Of blocks with the same words, all but the first are repeated, with all their runs.
4. Blocks with the same anchor may differ and still share some runs, where a passage begins or ends.
   Only there, runs are compared one by one, and only those of the first block of its kind.

Everything is a DataFrame expression.  A block is a row of a few numbers.  All blocks with one anchor
are sorted in the same task, which spills them if need be.  Texts are read again only where such ends are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.shared import let, stored

MIN_WORDS = 50
_SPACE = " \t\n\r\f\v"


def _key(doc: Column) -> Column:
    """A hash that names a document and is never null, so that null ids and texts can be joined."""
    return F.xxhash64(F.lit("doc"), doc["id"], doc["hash"])


def _hashed(texts: DataFrame, few: int) -> DataFrame:
    """``texts`` with the hash of the ``few`` words from each word on as ``words``, instead of ``text``.

    Nothing before the first or after the last word equals nothing elsewhere.
    """
    words = F.transform(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: F.when(w == "", F.col("key")).otherwise(F.xxhash64(w)))
    return texts.withColumn("words", words).drop("text").withColumn("words", F.transform("words", lambda w, i: F.xxhash64(
        w, *[F.get("words", i + j) for j in range(1, few)])))


def _stretch(at: Column, length: int, few: int) -> Column:
    """The hash of ``length`` words, from hashes of ``few``."""
    return F.xxhash64(*[F.get("words", at + j) for j in [*range(0, length - few, few), length - few]])


def _joined(spans: Column) -> Column:
    """Sorted spans (first, last) with those that follow each other directly made one."""
    firsts = F.filter(spans, lambda x, i: ~(F.get(spans, i - 1)["last"] + 1).eqNullSafe(x["first"]))
    lasts = F.filter(spans, lambda x, i: ~(x["last"] + 1).eqNullSafe(F.get(spans, i + 1)["first"]))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of ``min_words`` words of ``docs`` that occur at an earlier place.

    Returns one row per document with such runs: ``key``, which names it, and ``spans``, the places
    ``first`` to ``last`` where they begin, in order.
    """
    reach = max(1, 3 * min_words // 4)  # an anchor is among the first words of a run, as many as this
    length = min_words - reach + 1
    few = min(4, length)
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    texts = docs.select(doc.alias("doc"), _key(doc).alias("key"), F.col(text).alias("text"))
    place = F.struct("doc", "first")

    # Where no anchor is within reach, each run is a block of its own.
    n = F.size("words")
    anchors = F.filter(F.sequence(F.lit(0), n - length), lambda i: F.get("words", i) % max(1, reach // 4) == 0)
    # Short texts have none.  A filter would be pushed down and hash every text again.
    hashed = _hashed(texts, few).withColumn("anchors", F.when(n >= min_words, F.concat(anchors, F.array(n - length + 1))))

    def span(first: Column, last: Column, at: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), at.alias("at"))

    def spans(at: Column, i: Column) -> Column:
        begin = F.coalesce(F.get("anchors", i - 1) + 1, F.lit(0))
        near = F.array(span(F.greatest(begin, at - (reach - 1)), F.least(at, n - min_words), at))
        return F.when(begin > at - reach, near).otherwise(F.concat(F.transform(F.sequence(begin, at - reach), lambda x: span(x, x, x)), near))

    blocks = F.filter(F.flatten(F.transform("anchors", spans)), lambda b: b["first"] <= b["last"])
    blocks = hashed.select("doc", F.explode(F.transform(blocks, lambda b: F.struct(
        b["first"].alias("first"), b["last"].alias("last"), _stretch(b["at"], length, few).alias("anchor"),
        F.xxhash64(b["last"] - b["first"], _stretch(b["first"], min_words, few), _stretch(b["last"], min_words, few)).alias("block")))).alias("b"))
    same_anchor, same_block = Window.partitionBy("anchor"), Window.partitionBy("anchor", "block")
    compared = (blocks.select("doc", "b.*").repartition("anchor")
                .withColumn("later", place > F.min(place).over(same_block))
                .withColumn("differ", F.min("block").over(same_anchor) < F.max("block").over(same_anchor)).where("later or differ"))
    found = F.array_sort(F.collect_set(F.struct("first", "last", "later")))
    known = stored(compared.groupBy("doc").agg(found.alias("found")).select("doc", _key(F.col("doc")).alias("key"), *[
        let(F.filter("found", lambda b: b["later"] == later), _joined).alias(name) for name, later in (("spans", True), ("open", False))]), "repeated-blocks")

    open_runs = F.flatten(F.transform("open", lambda s: F.sequence(s["first"], s["last"])))
    runs = _hashed(texts.join(known.where(F.size("open") > 0).select("key", "open"), "key"), few).select("doc", F.explode(F.transform(
        open_runs, lambda i: F.struct(i.alias("first"), _stretch(i, min_words, few).alias("run")))).alias("x")).select("doc", "x.*")
    later = runs.withColumn("later", place > F.min(place).over(Window.partitionBy("run"))).where("later")
    every = known.select("key", F.explode("spans").alias("span")).union(later.select(_key(F.col("doc")), F.struct("first", F.col("first").alias("last"))))
    return stored(every.groupBy("key").agg(F.array_sort(F.collect_set("span")).alias("spans")).withColumn("spans", _joined(F.col("spans"))), "repeated-runs")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeated passages cut out of ``text``; the first place keeps its words.

    Columns and their order stay; ``n_lines_removed``, the number of lines and parts of lines
    that were cut, is added, or replaced.  Passages match up to white space.  A null text stays
    null, a document that repeats another one whole is left with an empty text, and texts under
    ``min_words`` words stay as they are.  Rows that repeat both id and text are one document
    and are treated alike.
    """
    docs = docs.drop("n_lines_removed", "_doc", "_cut", "_left")
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    # Runs overlap; each adds the words up to the next one.
    cut = repeated_runs(docs, doc_id, text, min_words).select(F.col("key").alias("_doc"), F.flatten(F.transform("spans", lambda x, i: F.sequence(
        x["first"], F.least(x["last"] + min_words, F.get("spans", i + 1)["first"]) - 1))).alias("_cut"))
    joined = docs.withColumn("_doc", _key(doc)).join(cut, "_doc", "left")

    def written(pieces: Column, kept: Column) -> Column:
        ends_line = lambda i: F.contains(F.get(pieces, i), F.lit("\n"))

        def piece(at: Column, i: Column) -> Column:
            # Where a cut ends with its line, what is left of the line before stays a line.
            before = F.get(kept, i - 1)
            joins = (before < at - 1) & ends_line(at - 1) & ~ends_line(before)
            return F.concat(F.when(joins, F.lit("\n")).otherwise(F.lit("")), F.get(pieces, at))

        left = F.array_join(F.transform(kept, piece), "")
        to_the_end = F.element_at("_cut", -1) == F.size(pieces) - 1
        parts = F.filter("_cut", lambda at, i: ends_line(at) | ~F.get("_cut", i + 1).eqNullSafe(at + 1))
        return F.struct(F.when(to_the_end, F.rtrim(left, F.lit(_SPACE))).otherwise(left).alias("text"), F.size(parts).alias("n"))

    # Each piece is a word and the white space after it.
    cut_down = let(F.split(text, r"(?<=\s)(?=\S)"), lambda pieces: let(
        F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.col("_cut")), lambda kept: written(pieces, kept)))
    left = joined.withColumn("_left", F.when(F.col("_cut").isNotNull(), cut_down))
    return left.select(
        *[F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.col("_left.text")).alias(text) if c == text else F.col(c) for c in docs.columns],
        F.coalesce("_left.n", F.lit(0)).alias("n_lines_removed"))
