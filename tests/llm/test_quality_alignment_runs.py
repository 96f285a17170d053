"""Quality rules, token alignment and periodic runs against plain statements of them, on small rows that include odd ones."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetcost.llm import periodic_runs, quality_rules, token_alignment
from fleetcost.llm.shingles import mixed

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b \n c", " two  spaces ", "\x00\x01  x", "東京 は 大きい 😀 don't 12 345!?", "x" * 3000, "▁ a b", "<s> <0x41> <|endoftext|>"]
SCHEMA = "doc_id bigint, text string, n_words string, runs string, links string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "n", "r", "l") for i, t in enumerate(texts)] + [(None, "a b a b a b a b", "n", "r", "l")] * 2, SCHEMA)


def _runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    """Maximal stretches of at least four periods, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= 3 * period:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((*k, q) for k, q in found.items())


def test_all_runs_are_found_at_every_scale():
    rng = random.Random(5)
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 5, 9, 17, 33]))]
            if rng.random() < 0.5:  # runs within the period of longer ones
                part = part * rng.randrange(1, 5) + [99]
            words += part * rng.randrange(1, 8) + part[: rng.randrange(len(part) + 1)]
        assert [tuple(r) for r in periodic_runs.find_runs(mixed(np.array(words, np.uint64))).tolist()] == _runs_by_hand(words)


def test_runs_of_documents(spark):
    texts = [*ODD_TEXTS, "so a b a b a b a b it  a a a a a a ends", "a a a a", " ".join(map(str, range(200))) + " " + " ".join(map(str, range(100))) * 5]
    got = {r.doc_id: r for r in periodic_runs.find(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted((r for r in _runs_by_hand(words) if r[1] >= 6), key=lambda r: (r[0], r[2]))
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs)
    assert got[len(ODD_TEXTS)].collapsed == "so a b it a ends" and got[len(ODD_TEXTS)].strongest == 1
    assert got[None].collapsed == "a b" and got[0].strongest is None
    assert periodic_runs.find(_docs(spark, []).limit(0)).collect() == []


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, bytes]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def _byte_level(vocabularies) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabularies[0])
    tokenizer.encode_special_tokens = True  # their strings in a text are then ordinary text
    return tokenizer


def test_fragments_join_in_any_order_to_the_whole(vocabularies):
    aligner, rng, byte_level = token_alignment.Aligner(*vocabularies), random.Random(2), _byte_level(vocabularies)
    texts = [t for t in ODD_TEXTS if t] + ["One two,\nthree  four. " * 9]
    for text in texts * 5:
        (whole,) = aligner._align([text], [byte_level.encode(f" {text}", add_special_tokens=False).ids], [aligner.b.encode(text)])
        cuts = [0, *sorted(rng.randrange(len(text) + 1) for _ in range(rng.randrange(6))), len(text)]
        parts = [aligner.fragment(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i: i + 2] = [aligner.join(parts[i], parts[i + 1])]
        joined = aligner.finish(parts[0])
        assert joined == whole if whole.same else not joined.same


def test_alignment_of_documents(spark, vocabularies):
    texts = [*ODD_TEXTS, "some words of a longer text, " * 30, "some words of a longer text, " * 30]
    aligned = token_alignment.align(_docs(spark, texts), *vocabularies, piece_chars=100).checkpoint()
    got = {r.doc_id: r for r in aligned.collect()}
    aligner, byte_level = token_alignment.Aligner(*vocabularies), _byte_level(vocabularies)
    counts, links = Counter(), {}
    for i, text in enumerate([*texts, "a b a b a b a b", "a b a b a b a b"]):
        a, b = (byte_level.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)) if text else ([], [])
        spans = []
        for ids, bytes_of in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
            ends = np.cumsum([len(bytes_of[x]) for x in ids]).tolist()
            spans.append(list(zip(ids, [0, *ends], ends)))
        same = all(b"".join(o[x] for x in ids) == f" {text}".encode() for ids, o in ((a, aligner.bytes_a), (b, aligner.bytes_b)))
        key = i if i < len(texts) else None
        links[key] = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e] if same else []
        counts.update(links[key])
        assert [(x >> 32, x & 0xFFFFFFFF) for x in got[key].links] == links[key]
        assert (got[key].n_a, got[key].n_b) == ((len(a), len(b)) if links[key] else (0, 0))
        assert sum(1 + g.split("|")[0].count(",") for g in got[key].token_groups.split(";") if g) == got[key].n_a
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    strength = token_alignment.link_strength(aligned).collect()
    assert len(strength) == len(texts) + 2
    for r in strength:
        mine = links[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (len(mine), sum(counts[x] == best[x[1]] for x in mine), sum(counts[x] for x in mine))


def test_counts_of_texts(spark):
    texts = [*ODD_TEXTS, "a b c d a b c\n#x\n \n#x\nA B\n", "1 " * 60]
    for r in quality_rules.measure(_docs(spark, texts)).where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_lines, r.n_dup_lines, r.n_repeat_words) == (len(lines), len(lines) - len(set(lines)), len(repeated))


def test_votes_find_junk_that_single_rules_know_little_of(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9))) for _ in range(80))
    good = [prose() + "." for _ in range(90)] + [prose() + " #tag" * 6 for _ in range(3)]
    junk = [prose().replace(" ", "$$$ ") for _ in range(8)]
    numbers = [" ".join(str(rng.randrange(10**5)) for _ in range(80))]  # no letters at all
    docs = _docs(spark, [*good, *junk, *numbers, None, "too short"])
    judged = {r.doc_id: r for r in quality_rules.judge(quality_rules.measure(docs)).collect()}
    assert all(judged[i].kept for i in range(len(good)))
    assert not any(judged[len(good) + i].kept for i in range(len(junk)))
    assert judged[len(docs.collect()) - 3].base_failed and judged[None].quality is None
    assert quality_rules.judge(quality_rules.measure(docs.limit(0))).collect() == []
