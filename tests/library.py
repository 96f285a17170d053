"""Query functions of the library by name, for the tests."""

from fleetcost.plans import loads, queries


def query(name: str):
    return getattr(queries, name, None) or getattr(loads, name)
