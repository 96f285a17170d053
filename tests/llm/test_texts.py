"""Corpus operators on texts against brute-force versions, on small rows that include odd ones."""

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from pyspark.sql import functions as F
from fleetcost.llm import byte_pieces, language, mixing, near_texts, repeated_lines, surrogates, toxicity
from fleetcost.llm.shingles import shingle_sets

SCHEMA = "doc_id bigint, text string, lang string, source string, copies int, row string, score double"
ODD_TEXTS = [None, "", " ", "\n\n", "word", "a  b \n c", "\x00\x01  x", "Æther ÅNGSTRÖM 東京 😀'll don't  12 345!?", "x" * 70_000]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "cloud", "Amber", "field", "north", "quiet", "paper"]) + str(rng.randrange(40))
                    for _ in range(n))


def _docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 7, "r", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_equal_tiktoken_and_decode_to_the_text(spark):
    with open(_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("test", pat_str=byte_pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_pieces.encode(_docs(spark, ODD_TEXTS), f"file://{_ranks()}", decoded="back")
    again = byte_pieces.decode(got, f"file://{_ranks()}", decoded="later")
    for row in again.collect():
        text = row.text or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.back) == bytes(row.later) == text.encode()


def _cut_by_hand(texts: list[str], least: int) -> list[set[int]]:
    """Lines in runs of ``least`` words or more that occur at an earlier place."""
    lines = [[(i, x.rstrip(" "), len(x.split())) for i, x in enumerate((t or "").split("\n")) if x.strip()] for t in texts]
    runs = [(tuple(x[1] for x in ls[a:b]), (d, a), {x[0] for x in ls[a:b]}) for d, ls in enumerate(lines)
            for a in range(len(ls)) for b in range(a + 1, len(ls) + 1) if sum(x[2] for x in ls[a:b]) >= least]
    first: dict = {}
    for key, place, _ in runs:
        first[key] = min(place, first.get(key, place))
    cut: list[set[int]] = [set() for _ in texts]
    for key, (d, a), at in runs:
        if first[key] < (d, a):
            cut[d] |= at
    return cut


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    pool = [_prose(rng, n) for n in (1, 2, 3, 5, 8)]
    texts = ODD_TEXTS[:6] + ["\n".join(rng.choice(pool + [""]) for _ in range(rng.randrange(9))) for _ in range(60)]
    texts = list(dict.fromkeys(texts))
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(_docs(spark, texts), min_words=8).collect()}
    found = {d: s for d, s in enumerate(_cut_by_hand(texts, 8))}
    assert any(found.values())
    for d, text in enumerate(texts):
        words = None if text is None else [w for i, x in enumerate(text.split("\n")) if i not in found[d] for w in x.split()]
        assert (None if got[d].text is None else got[d].text.split()) == words
        assert (got[d].n_lines_removed > 0) == bool(found[d])


def test_repeated_passages_inside_lines_are_cut(spark):
    rng = random.Random(8)
    shared = [f"word{rng.randrange(30)}" for _ in range(400)]
    texts = []
    for i in range(80):
        a, n = rng.randrange(300), rng.choice((40, 49, 50, 51, 60, 90))
        words = [f"own{i}-{j}" for j in range(rng.randrange(20))] + shared[a: a + n] + [f"end{i}-{j}" for j in range(rng.randrange(20))]
        texts.append("".join(w + rng.choice("      \n") for w in words).strip())
    seen, want = set(), []
    for t in texts:
        words, cut = t.split(), set()
        for a in range(len(words) - 49):
            run = tuple(words[a: a + 50])
            cut |= set(range(a, a + 50)) if run in seen else set()
            seen.add(run)
        want.append([w for i, w in enumerate(words) if i not in cut])
    got = repeated_lines.drop_repeated_lines(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text.split() for r in got] == want
    assert [r.n_lines_removed > 0 for r in got] == [w != t.split() for w, t in zip(want, texts)]
    passage = " ".join(shared[:50])
    got = repeated_lines.drop_repeated_lines(_docs(spark, [passage, f"a {passage}\nb", f"c\n{passage}\nd", f"e\n{passage}"])).orderBy("doc_id")
    assert [r.text for r in got.collect()] == [passage, "a \nb", "c\nd", "e"]


def test_a_copied_passage_is_one_span_also_among_few_different_words(spark):
    rng = random.Random(4)
    shared = [rng.choice("ab") + "c" * rng.randrange(9) for _ in range(300)] + ["same"] * 90
    texts = [" ".join(shared[:300]), " ".join(["x", *shared[20:220], "y"]), " ".join(["z"] + shared[300:])]
    docs = _docs(spark, texts)
    keys = {r.key: r.doc_id for r in docs.select("doc_id", repeated_lines._key(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))).alias("key")).collect()}
    got = {keys[r.key]: [tuple(s) for s in r.spans] for r in repeated_lines.repeated_runs(docs).collect()}
    assert got == {1: [(1, 151)], 2: [(2, 41)]}


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(8):
        words = _prose(rng, 120).split()
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_texts.near_duplicates(_docs(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]


def test_short_texts_alone_in_their_partitions(spark):
    docs = spark.range(1, 5, numPartitions=4).selectExpr("id doc_id", "substring('one two six ten', 1, int(4 * id - 1)) text")
    assert sorted(map(tuple, near_texts.near_duplicates(docs).collect())) == [(i, 1, i, True) for i in range(1, 5)]


def test_odd_sketches_tell_how_many_samples_differ():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**32, (200, near_texts.BANDS * near_texts.ROWS), dtype=np.uint32)
    b = a.copy()
    b[:, :12] += 1
    bits = np.bitwise_count((near_texts.odd_sketches(a) ^ near_texts.odd_sketches(b)).view(np.uint64)).sum(axis=1)
    assert abs(bits.mean() - 24) < 2 and bits.max() <= near_texts.most_odd_bits(0.85)
    assert [len(s) for s in shingle_sets(["", "a b", "a b c d e f", "A b c d e f g"])] == [0, 1, 2, 3]


def test_mixing_meets_target_shares_and_repeats(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'abcd' text", "if(id % 10 = 0, 'small', 'large') source", "1 copies")
    mixed = mixing.mix(docs, weights={"small": 1, "large": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 10_000) < 700 and abs(counts["large"] - 10_000) < 700
    copies = [r.copies for r in mixed.where("copy_no = 1 and source = 'small'").collect()]
    assert abs(np.var(copies + [0] * (2000 - len(copies))) - 5) < 0.8  # as a Poisson variable's, the mean
    assert mixed.orderBy("doc_id", "copy_no").collect() == mixing.mix(docs, weights={"small": 1, "large": 1}).orderBy("doc_id", "copy_no").collect()
    with pytest.raises(ValueError):
        mixing.repetition_rates(docs, weights={"small": 0})


def test_languages_are_told_apart(spark):
    words = {"xx": ["thak", "thorn", "wath"], "yy": ["zilo", "ozil", "lizo"]}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i in range(60) for lang in words]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    asked = [(0, rows[0][1], None), (1, rows[1][1].upper(), None), (2, None, None), (3, "12 !?", None), (4, "東京都", None)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id int, text string, lang string"), model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["xx", "yy", "und", "und"]
    assert got[4].lang_rejected and not got[0].lang_rejected and all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_knows_misspelt_words(spark):
    rng = random.Random(4)  # the insults are made up for the test
    texts = [_prose(rng, 60) for _ in range(240)]
    toxic = np.array([i % 3 == 0 for i in range(240)]).astype(int)
    texts = [f"{t[:150]} {rng.choice(['grumblefink', 'snotwobble'])} {t[150:]}" if x else t for t, x in zip(texts, toxic)]
    model = toxicity.train(texts, toxic)
    docs = _docs(spark, [_prose(rng, 400), _prose(rng, 400) + " grumblefinks " + _prose(rng, 50), None, ""])
    clean, bad, null, empty = [r.score for r in toxicity.score(docs, model).orderBy("doc_id").collect()]
    assert clean < 0.3 <= bad and null == empty < 0.3
    assert toxicity.train(["a", "b"], np.array([0, 0])).score(["a"])[0] < 0.01


def test_surrogates_are_consistent_and_distinct(spark):
    # All names and numbers are made up for the test.
    text = "Mrs. Anna Smith, Mr. Smith, +1 (098) 555-0174, (098) 555-0174, 4111 1111 1111 1111, a.b5@mail4.example.com, A.B5@mail4.example.com"
    new = surrogates.replace(text, b"key", {})[0]
    first, second = re.findall(r"M\w+\. (?:\w+ )?(\w+)", new)
    assert first == second != "Smith" and new.count("example") == 0
    phones = re.findall(r"\(\d{3}\) \d{3}-\d{4}", new)
    assert len(phones) == 2 and phones[0] == phones[1] != "(098) 555-0174"
    assert surrogates.replace("Госпожа Иванова", b"key", {})[0].endswith("а")
    rows = spark.createDataFrame([("ssn", f"{i:03d}") for i in range(0, 1000, 5)], "kind string, entity string")
    attempts = {r.entity: r.attempt for r in surrogates.attempts_needed(rows, b"key").collect()}
    given = [surrogates.surrogate("ssn", f"{i:03d}", b"key", attempts.get(f"{i:03d}", 0)) for i in range(0, 1000, 5)]
    assert attempts and len(set(given)) == 200 and not set(given) & {f"{i:03d}" for i in range(0, 1000, 5)}
    got = surrogates.replace_entities(_docs(spark, [*ODD_TEXTS, text]), b"key").orderBy("doc_id").collect()
    assert [r.text for r in got] == [*ODD_TEXTS, new] and got[-1].n_replaced == 8


def test_account_numbers_keep_valid_check_digits():
    # All account numbers are made up for the test.
    for i in range(300):
        text = f"pay to GB82 WEST 1234 5698 {i:04d} 32 now"
        new = surrogates.replace(text, b"key", {})[0]
        account = new[7:-4].replace(" ", "")
        assert new[:9] == "pay to GB" and len(new) == len(text) and new != text
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


@pytest.mark.parametrize("text, names", [
    ("Smith left. Mr. Smith came. SMITH'S dog saw Smith", "Smith Smith SMITH Smith"),
    ("Dr. Emily Clark wrote. Clark and Emily, by a clark", "Emily Clark Clark Emily"),
    ("Kevin Brown met John F. Kennedy and Carlos de Silva", "Kevin Brown John Kennedy Carlos Silva"),
    ("Mr. and Mrs. Miller, Herr Dr. Hans Meyer", "Miller Hans Meyer"),
    ("Mr. President, the President of Smithland", "President"),
])
def test_names_are_found_wherever_they_are_mentioned(text, names):
    # All names are made up for the test.
    assert [text[a:b] for a, b, *_ in surrogates.entities(text)] == names.split()


def test_no_entity_is_without_a_hint():
    # All secrets, numbers and names are made up for the test.
    rng = random.Random(6)
    texts = ["ab1c" * 8, "ABCDEF" * 7, "XY12 ABCD EFGH IJKL", "password=x", "a@b.c", "1.2.3.4", "+1 23 45", "(12)34-56", "Mr. Smith", "Anna Smith"]
    texts += ["".join(rng.choice("abcdefabcdef0123456789") for _ in range(rng.choice((32, 40)))) for _ in range(5_000)]
    for text in texts:
        assert surrogates._ENTITY.search(text) and surrogates._HINT.search(text), text
        assert surrogates.entities(text), text


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (repeated_lines.drop_repeated_lines(empty), near_texts.near_duplicates(empty), mixing.mix(empty),
                   surrogates.replace_entities(empty, b"key"), byte_pieces.encode(empty, f"file://{_ranks()}"),
                   toxicity.score(empty, toxicity.fit(empty, empty.selectExpr("doc_id", "copies toxic")))):
        assert result.collect() == []


def test_toxicity_is_fitted_on_labelled_texts(spark):
    """Words, labels and texts are made up; copies, null labels and null texts are among them."""
    docs = spark.createDataFrame([(i, None if i == 7 else f"the weather report {'grumblefink' if i % 2 else 'lovely'} number {i % 40}")
                                  for i in range(120)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 10 == 0 else i % 2) for i in range(100)] + [(1, 1), (500, 1)], "doc_id long, toxic int")
    scores = toxicity.fit(docs, labels).score(["a grumblefink came by", "a lovely day"])
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_without_labels_no_language_is_known(spark):
    docs = _docs(spark, ["some text", None])
    for learned_from in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        model = language.fit(learned_from)
        assert {(r.lang_pred, r.score) for r in language.identify(docs, model).collect()} == {("und", 0.0)}
    assert language.identify(docs.limit(0), model).collect() == []
