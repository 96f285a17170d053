"""Landed JSON pages: good lines become rows, malformed ones come back as rejects."""

from fleetcost.sources import landed
from fleetcost.sources.store import TableStore


def test_malformed_lines_are_returned(spark, tmp_path):
    # Pages made up for the test; the second one is cut off on purpose.
    lines = ['{"clusters": [{"cluster_id": "a"}, {"cluster_id": "b"}], "page_no": 1, "fetched_at": "2026-03-01T00:00:00Z"}',
             '{"clusters": [{"cluster_id": "c"', "", '{"page_no": 2, "fetched_at": "2026-03-01T00:00:00Z"}']
    (tmp_path / "pages.json").write_text("\n".join(lines))
    rows = landed.read_landed_json(spark, str(tmp_path), "raw_clusters").select("cluster_id", "page_no", "page_pos").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 0), ("b", 1, 1)]
    assert [r[0] for r in landed.landing_rejects(spark, str(tmp_path), "raw_clusters").collect()] == [lines[1]]


def test_pages_are_stored_with_damaged_lines_beside_them(spark, tmp_path):
    # Pages made up for the test; the second one is cut off on purpose, after a readable element.
    lines = ['{"jobs": [{"job_id": 1, "settings": {"name": "ü"}}, {"job_id": 2}], "page_no": 1, "fetched_at": "2026-03-01T00:00:00Z"}',
             '{"jobs": [{"job_id": 3}, {"job_id": 4', '{"page_no": 2}']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "pages.json").write_text("\n".join(lines), encoding="utf-8")
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):  # the second time changes nothing
        landed.store_pages(store, "raw_jobs", str(tmp_path / "in"), "1")
        found = landed.stored_pages(store, "raw_jobs")
        assert found.columns == [c.split(" ")[0] for c in ("job_id creator_user_name created_time settings page_no page_pos fetched_at").split()]
        assert sorted((r.job_id, r.page_pos) for r in found.collect()) == [(1, 0), (2, 1)]
        assert [r.line for r in landed.stored_rejects(store, "raw_jobs").collect()] == [lines[1]]
