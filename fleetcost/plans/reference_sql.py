"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module computes what the query of that
name returns, over views named after the landed tables (``raw_runs``,
``raw_clusters``, ...).  A first line ``-- with: a, b`` names shared common
table expressions from ``sql_common/``; they are prepended, with what they
need in turn, as one WITH clause.  The tests compare the Spark queries with
the expanded SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
COMMON = HERE / "sql_common"

# Shared expressions and the ones each needs, in an order that satisfies them.
NEEDS = {
    "latest_clusters": [],
    "latest_jobs": [],
    "latest_runs": [],
    "listed_clusters": ["latest_clusters"],
    "inferred_clusters": ["latest_runs"],
    "clusters": ["listed_clusters", "inferred_clusters"],
    "runs": ["latest_runs"],
    "prices": [],
    "priced": ["runs", "clusters", "prices"],
    "run_costs": ["priced"],
    "bucketed": ["priced", "runs"],
    "demand": ["bucketed"],
    "timeline_events": ["clusters"],
    "timeline_scan": ["timeline_events"],
    "timeline": ["timeline_scan"],
    "intervals": ["timeline"],
}


def _closure(names: list[str]) -> list[str]:
    wanted: set[str] = set()

    def visit(name: str) -> None:
        if name not in wanted:
            wanted.add(name)
            for dep in NEEDS[name]:
                visit(dep)

    for name in names:
        visit(name)
    return [n for n in NEEDS if n in wanted]


def expand(text: str) -> str:
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    names = [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    parts = [f"{n} AS (\n{(COMMON / f'{n}.sql').read_text().strip()}\n)" for n in _closure(names)]
    return "WITH " + ",\n".join(parts) + "\n" + rest


def load(name: str) -> str:
    return expand((HERE / f"{name}.sql").read_text())


def load_all() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(HERE.glob("*.sql"))}
