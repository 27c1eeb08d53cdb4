"""Nearest cells, connected droughts, projection skill and index links against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from aridity.operators.components import connected_components
from aridity.plans.common import grid
from tests.conftest import table_dir

ROOT = table_dir("sf0.01")


def groups(links: list[tuple], nodes: list) -> dict:
    """Smallest node of each node's component."""
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def kilometres(a: tuple, b: tuple) -> float:
    (la, oa), (lb, ob) = np.radians(a), np.radians(b)
    inner = np.sin((la - lb) / 2) ** 2 + np.cos(la) * np.cos(lb) * np.sin((oa - ob) / 2) ** 2
    return 2 * 6371 * np.arcsin(min(1, np.sqrt(inner)))


def test_components_of_chains_and_loose_nodes(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(70, 71), (71, 72), (72, 70), (5, 5), (71, 70)]
    nodes = list(range(1, 76))
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                                 spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == groups(links, nodes)
