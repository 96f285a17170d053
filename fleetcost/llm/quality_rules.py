"""Judge the quality of texts by rules that vote, weighed by how far each can be trusted.

Filters of hand-written rules usually drop a text that fails any of them, so that every weak rule costs
good texts.  Here each rule votes *good* or *bad* or abstains, and expectation-maximisation over the
votes of the whole corpus estimates, without any labels, how often each rule is right about good and
about bad texts.  A text is kept if, given all its votes, it is more probably good than not.

Rules give so few different combinations of votes that the model is fitted on their counts: one row
per combination, however large the corpus is.  Measuring, voting, fitting and judging are all
expressions that Spark evaluates itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.shared import let, stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
STEPS = 30
#: What is assumed before any vote is seen: the share of good texts, and how often rules are right about good and
#: about bad ones.  A rule knows one way of being bad, so it finds few bad texts.
GOOD_SHARE, RIGHT = 0.9, {"good": 0.98, "bad": 0.3}
#: These assumptions weigh as much as this share of all texts, so they count alike at every size.
PRIOR_WEIGHT = 0.01

#: Rules by name: a measure, up to where it speaks for a text, and from where on against it.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02, 0.10),
    "marks": ("try_divide(n_marks, word_chars)", 0.10, 0.20),
    "capitals": ("try_divide(n_capitals, n_letters)", 0.15, 0.40),
    "repeated words": ("try_divide(n_repeat_words, n_words)", 0.10, 0.30),
    "repeated lines": ("try_divide(n_dup_lines, n_lines)", 0.05, 0.30),
    "long words": ("try_divide(word_chars, n_words)", 9.0, 14.0),
    "short words": ("try_divide(n_words, word_chars)", 1 / 3.5, 1 / 2.5),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of words that occur more than once."""
    def windows(hashes: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.struct(
            F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]).alias("window"), i.alias("at"))))

    def repeated(found: Column) -> Column:
        window = lambda i: F.get(found, i)["window"]
        return F.sort_array(F.transform(F.filter(found, lambda x, i: (x["window"] == window(i - 1)) | (x["window"] == window(i + 1))), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda acc, at: F.struct(
            (acc["n"] + at + WINDOW - F.greatest(at, acc["end"])).alias("n"), (at + WINDOW).alias("end")))["n"]

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), lambda found: covered(repeated(found))))
    return F.when(F.size(words) >= WINDOW, counted).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole ``text`` added, in place of columns of these names.

    ``n_words`` (separated by ASCII white space), ``word_chars`` in them, ``n_symbols`` (``#*$%&|<>``), ``n_marks``
    (neither letters, digits nor white space), ``n_letters``, ``n_capitals``, ``n_lines`` with a word, ``n_dup_lines``
    that equal an earlier one, and ``n_repeat_words`` in groups of three that occur more than once.  A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda characters: F.length(F.translate(whole, characters, ""))
    without_class = lambda characters: F.length(F.regexp_replace(whole, characters, ""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.trim(x, F.lit(SPACE))) > 0)
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = {
        "word_chars": without(SPACE),
        "n_symbols": F.length(whole) - without(SYMBOLS),
        "n_marks": F.length(whole) - without_class(r"[^\p{L}\p{M}\p{N}\s]+"),
        "n_letters": F.length(whole) - without_class(r"\p{L}+"),
        "n_capitals": F.length(whole) - without_class(r"\p{Lu}+"),
    }
    by_line = let(lines, lambda ls: F.struct(F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines")))
    by_word = let(words, lambda ws: F.struct(F.size(ws).alias("n_words"), _repeated_words(ws).alias("n_repeat_words")))
    names = [*counts, "n_lines", "n_dup_lines", "n_words", "n_repeat_words"]
    measured = docs.select("*", F.struct(*[c.alias(n) for n, c in counts.items()]).alias("_c"), by_line.alias("_l"), by_word.alias("_w"))
    return measured.select(*[c for c in docs.columns if c not in names], *[F.col(f"{s}.{n}").cast("bigint").alias(n) for s, ns in {
        "_w": names[-2:], "_c": counts, "_l": names[-4:-2]}.items() for n in ns])


def votes() -> Column:
    """The votes of all rules in order: 1 for a text, -1 against it, 0 if a rule abstains or measures nothing."""
    return F.array(*[F.when(F.expr(x) <= good, 1).when(F.expr(x) >= bad, -1).otherwise(0) for x, good, bad in RULES.values()])


def _fitted(patterns: Column) -> Column:
    """The model after all steps: share of good texts, and per rule how often it is right about good and about bad ones."""
    total = F.aggregate(patterns, F.lit(0.0), lambda n, p: n + p["n"])
    prior = PRIOR_WEIGHT * total + 1e-9
    start = F.struct(F.lit(GOOD_SHARE).alias("share"), *[F.array_repeat(F.lit(r), len(RULES)).alias(side) for side, r in RIGHT.items()])

    def step(model: Column, _: Column) -> Column:
        def improved(judged: Column) -> Column:
            good = F.aggregate(judged, F.lit(0.0), lambda n, p: n + p["good"])

            def accuracy(side: str, vote: int) -> Column:
                def of_rule(rule: Column) -> Column:
                    counted = F.aggregate(judged, F.struct(F.lit(0.0).alias("right"), F.lit(0.0).alias("all")), lambda acc, p: F.struct(
                        (acc["right"] + F.when(F.get(p["votes"], rule) == vote, p[side]).otherwise(0.0)).alias("right"),
                        (acc["all"] + F.when(F.get(p["votes"], rule) != 0, p[side]).otherwise(0.0)).alias("all")))
                    return let(counted, lambda c: (c["right"] + RIGHT[side] * prior) / (c["all"] + prior))
                return F.transform(F.sequence(F.lit(0), F.lit(len(RULES) - 1)), of_rule)

            return F.struct(((good + GOOD_SHARE * prior) / (total + prior)).alias("share"),
                            accuracy("good", 1).alias("good"), accuracy("bad", -1).alias("bad"))

        judged = F.transform(patterns, lambda p: let(posterior(p["votes"], model), lambda good: F.struct(
            p["votes"].alias("votes"), (p["n"] * good).alias("good"), (p["n"] * (1 - good)).alias("bad"))))
        return let(judged, improved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)


def posterior(vote: Column, model: Column) -> Column:
    """The probability that a text with these votes is good."""
    weighed = F.zip_with(F.zip_with(model["good"], model["bad"], lambda g, b: F.struct(g.alias("g"), b.alias("b"))), vote, lambda m, v: F.when(
        v == 1, F.log(m["g"] / (1 - m["b"]))).when(v == -1, F.log((1 - m["g"]) / m["b"])).otherwise(0.0))
    odds = F.aggregate(weighed, F.log(model["share"] / (1 - model["share"])), lambda a, b: a + b)
    return 1 / (1 + F.exp(-odds))


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with the rules' ``votes``, the probability ``quality`` that a text is good, and ``kept``.

    ``measured`` comes from ``measure`` and is read twice, so it should be stored.  Texts of under 50 words, or with
    over half of their words in repeated groups, fail at once (``base_failed``); they don't vote and have no
    ``quality``.  The new columns replace those of the same names.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    voted = measured.drop("votes", "quality", "kept").withColumn("base_failed", failed).withColumn("votes", F.when(~F.col("base_failed"), votes()))
    patterns = voted.where("not base_failed").groupBy("votes").agg(F.count("*").alias("n"))
    # One row per combination of votes: at most 3 to the power of the number of rules.
    fitted = patterns.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns")).withColumn("model", _fitted(F.col("patterns")))
    judged = stored(fitted.select("model", F.explode("patterns.votes").alias("votes")).select("votes", posterior(F.col("votes"), F.col("model")).alias("quality")), "rule-votes")
    found = voted.join(F.broadcast(judged), "votes", "left")
    return found.select(*[c for c in voted.columns if c != "votes"], "votes", "quality", F.coalesce(F.col("quality") >= 0.5, F.lit(False)).alias("kept"))
