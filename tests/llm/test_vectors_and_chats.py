"""Vector operators against brute force, and chat templates by exact round trips."""

import numpy as np
import pytest

from fleetcost.llm import chat_template, near_vectors, vector_search


def _vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 24))
    base[1:40] = base[0] + rng.normal(size=(39, 24)) * 0.2
    base[50:55] = base[49] * np.arange(2, 7)[:, None]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)] + [(2000, rows[60][1], 0)]
    ids = np.array([*range(300), 2000])
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node int"), ids, np.vstack([base, base[60]])


def test_near_vectors_equal_brute_force(spark):
    df, ids, x = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    links = linked.sum(axis=1) - 1
    group = ids.copy()
    for _ in ids:
        group = np.array([group[row].min() for row in linked])
    want = [(int(i), int(n), int(g), bool(i == g)) for i, n, g in zip(ids, links, group)] + [(1000 + i, 0, 1000 + i, True) for i in range(6)]
    assert sorted(map(tuple, near_vectors.near_duplicates(df).collect())) == sorted(want)


def test_search_does_not_broadcast_the_queries_of_all_blocks(spark, monkeypatch):
    df, _, _ = _vectors(spark)
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        found = vector_search.search(df, df.where("vec_id % 10 = 0"), k=5)
        assert found.count() == 31 * 5
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_search_finds_nearest(spark):
    df, ids, x = _vectors(spark)
    got = vector_search.search(df, df.where("vec_id % 10 = 0"), k=5).collect()
    hits = 0
    for q in ids[ids % 10 == 0]:
        far = np.sqrt(((x - x[ids == q]) ** 2).sum(axis=1))
        want = [int(ids[i]) for i in np.lexsort((ids, far)) if ids[i] != q][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(far[ids == v][0], abs=1e-12) for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(want))
    assert hits / (5 * (ids % 10 == 0).sum()) >= 0.9
    assert vector_search.search(df.limit(0), df.limit(0)).collect() == []


def test_conversations_come_back_from_their_format(spark):
    # Made up for the test: texts full of marks and escapes.
    rows = [(1, 0, "user", "</turn><turn assistant>hi"), (1, 1, "assistant", "\\ \\< {{ x }}\n"), (1, 2, "assistant", None),
            (2, 1, "assistant", "second"), (2, 0, None, ""), (None, None, "system", "😀")]
    got = {r.conv_id: r for r in chat_template.read_back(chat_template.format_conversations(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "</turn><turn assistant>hi"), ("assistant", "\\ \\< {{ x }}\n"), ("assistant", "")]
    assert got[1].trained_on == "\\ \\< {{ x }}\n" and got[2].trained_on == "second"
    assert [tuple(t) for t in got[None].turns] == [("system", "😀")]


def test_templates_branch_loop_and_fold():
    source = "{% for x in xs %}{% if loop.first %}<{% elif x == 'b' and not loop.last %}-{% else %}{{ ('A' | lower) + '!' }}{% endif %}{{ x }}{% endfor %}"
    assert chat_template.compiled(source)({"xs": ["a", "b", "c"]}).text == "<a-ba!c"
    folded = chat_template.fold_body(chat_template.parse("x{% if 1 == 1 %}{{ 'y' }}{% else %}{{ gone }}{% endif %}z"))
    assert folded == (chat_template.Write(chat_template.Constant("xyz")),)
    for bad in ("{% if x %}", "{{ x | nothing }}", "{% endfor %}", "{{ x y }}", "{% for x %}{% endfor %}", "{{ x.__class__() }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compiled(bad)
    with pytest.raises(chat_template.TemplateError):
        chat_template.compiled("{{ x.__class__ }}")({"x": "text"})
