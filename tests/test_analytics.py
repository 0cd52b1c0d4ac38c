"""Sketches, sampling, graph and models, checked against exact or brute-force results."""

from __future__ import annotations

import math

import numpy as np
from tripmart.operators import graph


def test_label_propagation_separates_two_dense_groups(spark):
    # Two made-up groups of zones with heavy traffic inside each and one light link between them.
    rows = [(1, 2, 50), (2, 3, 50), (3, 1, 50), (4, 5, 50), (5, 6, 50), (6, 4, 50), (3, 4, 1)]
    edges = spark.createDataFrame(rows, "src long, dst long, w long")
    labels = {r.id: r.label for r in graph.label_propagation(edges).collect()}
    assert labels[1] == labels[2] == labels[3]
    assert labels[4] == labels[5] == labels[6]
    assert labels[1] != labels[4]
