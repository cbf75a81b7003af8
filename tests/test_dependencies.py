"""Columns that determine others, against plain Python over every set of columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tripledger.operators.dependencies import CODE_COLUMNS, column_dependencies
from tripledger.sources.tables import read_trips


def smallest_determinants(rows, columns, least_percent, most_columns):
    """Every determinant without a smaller one inside it, with its values, records and breaks."""
    def breaks(determinant, dependent):
        groups = defaultdict(Counter)
        for r in rows:
            groups[tuple(r[c] for c in determinant)][r[dependent]] += 1
        return len(groups), sum(sum(g.values()) - max(g.values()) for g in groups.values())

    out = {}
    for y in columns:
        _, unexplained = breaks((), y)
        for size in range(1, most_columns + 1):
            for x in combinations([c for c in columns if c != y], size):
                smaller = any((",".join(part), y) in out for k in range(1, size) for part in combinations(x, k))
                values, breaking = breaks(x, y)
                if unexplained and not smaller and 100 * breaking <= (100 - least_percent) * unexplained:
                    out[",".join(x), y] = values, len(rows), breaking
    return out


def found(df):
    return {(r.determinant, r.dependent): (r.n_values, r.n_records, r.n_breaking) for r in df.collect()}


@pytest.mark.parametrize("least_percent", [50, 90])
def test_matches_every_set_tried_in_plain_python(spark, least_percent):
    rng, rows = random.Random(3), []
    for _ in range(400):  # made-up codes: c follows a and b together, d follows a; some are off or missing
        a, b = rng.randrange(4), rng.choice([0, 1, None])
        rows.append({"a": a, "b": b, "c": (a + (b or 0)) % 3 if rng.random() < 0.98 else None,
                     "d": a // 2 if rng.random() < 0.97 else 5, "e": 7})
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "a INT, b INT, c INT, d INT, e INT")
    expected = smallest_determinants(rows, list("abcde"), least_percent, 2)
    assert found(column_dependencies(df, tuple("abcde"), least_percent)) == expected
    assert ("a", "d") in expected and ("a,b", "c") in expected


def test_trip_codes(spark, small_dir):
    trips = read_trips(spark, small_dir, "green")
    rows = [r.asDict() for r in trips.select(*CODE_COLUMNS).collect()]
    assert found(column_dependencies(trips)) == smallest_determinants(rows, CODE_COLUMNS, 50, 2)
    assert found(column_dependencies(trips.limit(0))) == {}
