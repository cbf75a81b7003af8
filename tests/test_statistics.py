"""Estimates, trimming, PageRank and models checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripledger.operators import approx, graph, models, trim
from tripledger.operators.forecast import daily_revenue_forecast
from tripledger.sources.tables import read_trips


@pytest.fixture(scope="module")
def green(spark, data_root):
    return read_trips(spark, f"{data_root}/sf0.01", "green")


def test_trim_matches_brute_force(spark, green):
    got = {(r.src_year, r.src_month): r for r in trim.iterative_fare_outlier_trim(green).collect()}
    pdf = green.where(F.col("total_amount").isNotNull()).select("src_year", "src_month", "total_amount").toPandas()
    for (y, m), grp in pdf.groupby(["src_year", "src_month"]):
        v = grp["total_amount"].to_numpy()
        total, passes = len(v), 0
        while True:
            keep = np.abs(v - v.mean()) <= 3 * v.std()
            if keep.all():
                break
            v, passes = v[keep], passes + 1
        r = got[(y, m)]
        assert (r.passes, r.kept, r.removed) == (passes, len(v), total - len(v))
        assert math.isclose(r.mean, v.mean(), rel_tol=1e-9) and math.isclose(r.stddev, v.std(), rel_tol=1e-7)


def test_trim_single_value(spark):
    df = spark.createDataFrame([(2021, 1, 5.0)], "src_year INT, src_month INT, total_amount DOUBLE")
    r = trim.iterative_fare_outlier_trim(df).first()
    assert (r.passes, r.kept, r.removed, r.mean, r.stddev) == (0, 1, 0, 5.0, 0.0)


def test_pagerank_matches_dense_power_iteration(spark, green):
    got = {r.location_id: r.pagerank for r in graph.zone_flow_pagerank(green).collect()}
    e = graph.zone_flow_edges(green).toPandas()
    ids = sorted(set(e.src) | set(e.dst))
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, d, x in e.itertuples(index=False):
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nr = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            break
        r = nr
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in ids) < 1e-10


def test_distinct_zone_estimate_within_five_percent(green):
    got = approx.approx_distinct_zones_per_day(green).collect()
    exact = {r.d: r.n for r in green.where(F.col("lpep_dropoff_datetime").isNotNull()).groupBy(
        F.date_format("lpep_dropoff_datetime", "yyyy-MM-dd").alias("d")).agg(
        F.countDistinct("PULocationID").alias("n")).collect()}
    for r in got:
        assert abs(r.est_pickup_zones - exact[r.dropoff_date]) <= 0.05 * exact[r.dropoff_date]


def test_quantiles_within_rank_error(green):
    got = approx.approx_fare_quantiles_per_month(green).collect()
    pdf = green.where(F.col("total_amount").isNotNull()).select("src_year", "src_month", "total_amount").toPandas()
    for r in got:
        v = np.sort(pdf[(pdf.src_year == r.src_year) & (pdf.src_month == r.src_month)].total_amount.to_numpy())
        n = len(v)
        assert n == r.n_values
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(v == x)[0] + 1
            assert len(ranks) and np.any(np.abs(ranks - q * n) <= 0.01 * n + 1)


def test_sampled_estimate_is_close_in_total(green):
    est = approx.sampled_daily_revenue_estimate(green, 0.5, seed=7).agg(F.sum("est_revenue")).first()[0]
    exact = green.where(F.col("lpep_dropoff_datetime").isNotNull()).agg(F.sum("total_amount")).first()[0]
    assert abs(est - exact) / exact < 0.05


def test_tip_classifier_quality(green):
    r = models.tip_classifier(green).first()
    assert r.n_train == green.where("src_year = 2021 AND tip_amount IS NOT NULL").count()
    assert r.n_test == green.where("src_year = 2022 AND tip_amount IS NOT NULL").count()
    assert r.auc >= 0.8


def test_fare_regression_learns(green):
    r = models.fare_regression(green).first()
    assert r.n_train > 0 and r.n_test > 0 and r.r2 > 0.5


def test_forecast_covers_the_horizon(green):
    rows = daily_revenue_forecast(green, 14).collect()
    assert len(rows) == 14
    assert all(r.lower_95 <= r.forecast_revenue <= r.upper_95 for r in rows)


def test_forecast_backtest_beats_recent_mean(green):
    from tripledger.operators.forecast import revenue_history

    history = {r.day.isoformat(): r.revenue for r in revenue_history(green).collect()}
    rows = [r for r in daily_revenue_forecast(green, 28, history_end="2022-11-30").collect()
            if r.dropoff_date in history]
    actual = np.array([history[r.dropoff_date] for r in rows])
    model_mae = np.abs(actual - np.array([r.forecast_revenue for r in rows])).mean()
    recent = np.array([v for k, v in history.items() if "2022-11-03" <= k <= "2022-11-30"])
    assert model_mae <= 1.1 * np.abs(actual - recent.mean()).mean()
    covered = np.mean([r.lower_95 <= history[r.dropoff_date] <= r.upper_95 for r in rows])
    assert covered >= 0.8


def test_sampled_estimate_with_full_sample_is_exact(green):
    est = {r.dropoff_date: (r.n_sampled, r.est_trips, r.est_revenue, r.se_revenue)
           for r in approx.sampled_daily_revenue_estimate(green, 1.0).collect()}
    exact = {r.d: (r.n, r.s) for r in green.where(F.col("lpep_dropoff_datetime").isNotNull()).groupBy(
        F.date_format("lpep_dropoff_datetime", "yyyy-MM-dd").alias("d")).agg(
        F.count("*").alias("n"), F.round(F.sum("total_amount"), 2).alias("s")).collect()}
    assert set(est) == set(exact)
    for day, (n, s) in exact.items():
        n_sampled, est_trips, est_revenue, se = est[day]
        assert n_sampled == n and est_trips == n and se == 0.0
        assert (est_revenue is None and s is None) or abs(est_revenue - s) < 0.011


def test_trim_keeps_equal_totals(spark):
    rows = [(2021, 1, 1.07)] * 20 + [(2021, 1, 1000.0)]
    r = trim.iterative_fare_outlier_trim(
        spark.createDataFrame(rows, "src_year INT, src_month INT, total_amount DOUBLE")).first()
    assert (r.passes, r.kept, r.removed, r.mean, r.stddev) == (1, 20, 1, 1.07, 0.0)


def test_trim_is_exact_after_an_absurd_total(spark):
    # Made-up totals: one is so large that squares around the first mean would hide all others.
    usual = [10.0 + 0.01 * i for i in range(200)] + [500.0]
    rows = [(2021, 1, v) for v in [*usual, 1e13]] + [(2021, 2, 7.5), (2021, 2, 8.5)]
    got = {r.src_month: r for r in trim.iterative_fare_outlier_trim(
        spark.createDataFrame(rows, "src_year INT, src_month INT, total_amount DOUBLE")).collect()}
    v = np.array(usual[:-1])
    assert (got[1].passes, got[1].kept, got[1].removed) == (2, 200, 2)
    assert math.isclose(got[1].mean, v.mean(), rel_tol=1e-12) and math.isclose(got[1].stddev, v.std(), rel_tol=1e-9)
    assert (got[2].passes, got[2].kept, got[2].mean, got[2].stddev) == (0, 2, 8.0, 0.5)


def test_pagerank_keeps_nodes_that_no_edge_leads_to(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 2, 1.0)], "src LONG, dst LONG, w DOUBLE")
    got = {r.location_id: r.pagerank for r in graph.pagerank(edges).collect()}
    assert set(got) == {1, 2, 3}
    assert abs(sum(got.values()) - 1) < 1e-9 and abs(got[1] - 0.05) < 1e-9


def test_equal_revenues_tie_whatever_the_order_of_their_records(spark):
    from tripledger.operators.zones import top_pickup_zones_by_revenue
    rows = [(2021, 1, 7, x) for x in (0.1, 0.2, 0.3)] + [(2021, 1, 8, x) for x in (0.3, 0.2, 0.1)]
    df = spark.createDataFrame(rows, "src_year INT, src_month INT, PULocationID LONG, total_amount DOUBLE").coalesce(1)
    assert {r.pickup_location_id for r in top_pickup_zones_by_revenue(df, 1).collect()} == {7, 8}


def test_full_run_writes_its_check_report_and_refuses_missing_months(spark, green, small_dir):
    from tripledger import jobs
    from tripledger.plans import elt
    jobs.elt_full_run(spark, small_dir)
    assert spark.table(elt.CHECKS_TABLE).count() == 14
    with pytest.raises(ValueError, match="months \\[2\\]"):
        elt.load_raw(green.where("src_month <> 2"), months="1-3", table="never_written")
    assert not spark.catalog.tableExists("never_written")
