"""Level shifts, waiting times and redelivered trips against plain Python and SQL on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict, deque
from functools import cache
from statistics import mean, median

import duckdb
import numpy as np
import pytest

from tests.conftest import normalized
from tripledger.operators import changes, trips
from tripledger.sources.layouts import RAW_GREEN_SCHEMA

START = dt.datetime(2021, 1, 1)


def trip(spark_schema=RAW_GREEN_SCHEMA, **values):
    return tuple(values.get(f.name) for f in spark_schema)


def cheapest_division(x, least, weight):
    """Cost and starts of the best division, trying every one."""
    noise = mean((b - a) ** 2 for a, b in zip(x, x[1:])) / 2

    @cache
    def best(start):
        out = (float("inf"), 0, ())
        for end in range(start + least, len(x) + 1):
            own = sum((v - mean(x[start:end])) ** 2 for v in x[start:end])
            if end == len(x):
                out = min(out, (own, 1, (start,)))
            elif len(x) - end >= least:
                rest, runs, starts = best(end)
                out = min(out, (own + weight * math.log(len(x)) * noise + rest, runs + 1, (start, *starts)))
        return out

    return best(0)


@pytest.mark.parametrize("seed", range(6))
def test_runs_cost_the_least(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.integers(0, 12, 5), rng.integers(3, 9, 5)) + rng.standard_normal(1)[0] + rng.random(1)[0] * seed
    x = x + rng.standard_normal(len(x))
    assert tuple(changes.best_runs(x, 3, 3.0)) == cheapest_division(tuple(x.tolist()), 3, 3.0)[2]


def test_constant_and_short_series_have_one_run():
    assert changes.best_runs(np.full(200, 0.1), 28, 3.0) == [0]
    assert changes.best_runs(np.arange(55.0), 28, 3.0) == [0]
    assert changes.best_runs(np.zeros(0), 28, 3.0) == [0]


def test_level_shift_of_one_zone(spark):
    rows = []
    for day in range(90):  # zone 7 earns 10 or 11 a day, and 30 more from 10 February on; zone 8 has one odd day
        at = START + dt.timedelta(days=day, hours=9)
        for zone, amount in ((7, 10.0 + day % 2 + 30 * (day >= 40)), (8, 10.0 + day % 2 + 500 * (day == 50)), (None, 1.0 * day)):
            rows.append(trip(PULocationID=zone, total_amount=amount, lpep_dropoff_datetime=at, src_year=2021, src_month=at.month))
    got = changes.revenue_level_shifts(spark.createDataFrame(rows, RAW_GREEN_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(7, "2021-02-10", 10.5, pytest.approx(40.5))]
    assert changes.revenue_level_shifts(spark.createDataFrame([], RAW_GREEN_SCHEMA)).count() == 0


def test_waiting_times_match_a_queue(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(1500):
        begin = START + dt.timedelta(minutes=rng.randrange(3 * 1440))
        rows.append(trip(PULocationID=rng.choice([1, 1, 2, 3, None]), DOLocationID=rng.choice([1, 2, 2, 3, 4, None]),
                         lpep_pickup_datetime=begin, lpep_dropoff_datetime=begin + dt.timedelta(minutes=rng.randrange(-5, 90)),
                         src_year=2021, src_month=1))
    rows += rows[:50] + [trip(PULocationID=1, DOLocationID=1, lpep_pickup_datetime=START, src_year=2021, src_month=1)]
    events = []
    names = RAW_GREEN_SCHEMA.fieldNames()
    for r in set(rows):
        r = dict(zip(names, r))
        begin, end = r["lpep_pickup_datetime"], r["lpep_dropoff_datetime"]
        if end and begin < end:
            events += [(end, 0, r["DOLocationID"]), (begin, 1, r["PULocationID"])]
    waiting, pickups, waits = defaultdict(deque), defaultdict(int), defaultdict(list)
    for at, leaves, zone in sorted((e for e in events if e[2] is not None), key=lambda e: e[:2]):
        queue = waiting[zone, at.date()]
        if not leaves:
            queue.append(at)
        else:
            pickups[zone] += 1
            if queue:
                waits[zone].append((at - queue.popleft()).total_seconds() / 60)
    want = [(z, n, len(waits[z]), mean(waits[z]), median(waits[z])) for z, n in pickups.items()]
    got = trips.zone_waiting_times(spark.createDataFrame(rows, RAW_GREEN_SCHEMA)).collect()
    assert normalized(got) == normalized(want)


def test_only_records_equal_in_every_column_are_one_trip(spark):
    base = dict(VendorID=1, PULocationID=1, DOLocationID=2, lpep_pickup_datetime=START, store_and_fwd_flag="N", tip_amount=0.0,
                lpep_dropoff_datetime=START + dt.timedelta(minutes=10), fare_amount=5.0, src_year=2021, src_month=1)
    # Made-up trips that differ from the first in one value, or have the same values and nulls in other columns.
    others = [dict(base, fare_amount=None), dict(base, store_and_fwd_flag=""), dict(base, store_and_fwd_flag=None),
              dict(base, src_month=2), dict(base, VendorID=None), dict(base, fare_amount=None, extra=5.0), dict(base, fare_amount=float("nan")),
              dict(base, tip_amount=None, tolls_amount=0.0), dict(base, PULocationID=None), dict(base, DOLocationID=None)]
    copies = [base, dict(base, tip_amount=-0.0), dict(base, fare_amount=float("nan")), dict(base, PULocationID=None)]
    green_trips = spark.createDataFrame([trip(**r) for r in [base, *others, *copies]], RAW_GREEN_SCHEMA)
    assert green_trips.distinct().count() == 11
    got = trips.zone_waiting_times(green_trips).collect()
    assert [tuple(r) for r in got] == [(1, 10, 0, None, None)]
    got = trips.peak_trips_in_progress(green_trips).collect()
    assert [tuple(r) for r in got] == [("2021-01-01", 11, 11, START)]


@pytest.mark.parametrize("query", [trips.zone_waiting_times, trips.peak_trips_in_progress])
def test_journeys_shuffle_only_times_zones_and_hashes(spark, query):
    plan = query(spark.createDataFrame([trip(src_year=2021, src_month=1)], RAW_GREEN_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 3 and not any("fare_amount" in line for line in shuffles)


def test_redelivered_trips_match_sql(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(600):
        begin = START + dt.timedelta(seconds=rng.randrange(3600))
        rows.append(trip(VendorID=rng.choice([1, 1, None]), PULocationID=rng.choice([1, 2]), DOLocationID=rng.choice([1, None]),
                         lpep_pickup_datetime=rng.choice([begin, START, None]), total_amount=rng.choice([5.0, 6.0, None]),
                         lpep_dropoff_datetime=begin + dt.timedelta(seconds=600 + rng.randrange(90)),
                         src_year=2021, src_month=rng.choice([1, 2])))
    green_trips = spark.createDataFrame(rows + rows[:100], RAW_GREEN_SCHEMA)
    con = duckdb.connect()
    con.register("green_trips", green_trips.toArrow())
    want = con.execute(trips.REDELIVERED_TRIPS_SQL)
    got = trips.redelivered_trips_with_changes(green_trips)
    assert got.columns == [d[0] for d in want.description]
    want = want.fetchall()
    assert len(want) > 50 and normalized(got.collect()) == normalized(want)
