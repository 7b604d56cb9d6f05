"""Learned views: brute-force fits and held-out accuracy on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np

from kibble.plans import models


def test_trend_matches_numpy_least_squares(spark, sf001):
    from kibble.sources.tables import read_warehouse

    wh = read_warehouse(spark, sf001)
    series = models.category_months(wh["sales_fact"], wh["product"])
    forecast = models.trend_forecast(series, horizon=2).collect()
    points = {}
    for r in series.collect():
        points.setdefault(r.product_category, []).append((r.t, r.y))
    last_t = max(t for pts in points.values() for t, _ in pts)
    for category, pts in points.items():  # months without sales count as zero
        sold = dict(pts)
        points[category] = [(t, sold.get(t, 0.0)) for t in range(min(sold), last_t + 1)]
    for r in forecast:
        t, y = zip(*points[r.product_category])
        slope, intercept = np.polyfit(np.array(t, float), np.array(y, float), 1) if len(t) > 1 else (0.0, y[0])
        step = (r.year * 12 + r.month - 1) - last_t
        want = max(intercept + slope * (last_t + step), 0.0)
        assert abs(float(r.forecast_revenue) - want) <= 0.01 + 1e-6 * abs(want)
        assert abs(r.monthly_trend - slope) <= 1e-6 * max(1.0, abs(slope))


def test_held_out_forecast_beats_a_flat_mean(spark):
    """Made-up series with a clear upward trend: the trend forecast wins on held-out months."""
    rows = [("c", t, 1000.0 + 50.0 * t + random.Random(t).uniform(-20, 20)) for t in range(24_000, 24_036)]
    series = spark.createDataFrame(rows, "product_category string, t long, y double")
    train = series.where("t < 24033")
    held = {t: y for _, t, y in rows if t >= 24033}
    got = {r.year * 12 + r.month - 1: float(r.forecast_revenue) for r in models.trend_forecast(train, 3).collect()}
    flat = sum(y for _, t, y in rows if t < 24033) / 33
    err_model = sum(abs(got[t] - y) for t, y in held.items())
    err_flat = sum(abs(flat - y) for y in held.values())
    assert err_model < err_flat / 5


def test_rfm_segments_separate_clear_groups(spark):
    """Three made-up customer groups: frequent big spenders, occasional, and long-gone buyers."""
    rng = random.Random(3)
    rows, sid = [], 0
    for c in range(60):
        kind = c % 3
        n = [40, 5, 2][kind]
        for _ in range(n):
            sid += 1
            day = dt.date(2024, 12, 31) - dt.timedelta(days=[rng.randint(0, 20), rng.randint(60, 120), rng.randint(500, 700)][kind])
            amount = D([500, 50, 20][kind]) + D(rng.randint(0, 99)) / 100
            rows.append((sid, c, day, amount))
    fact = spark.createDataFrame(rows, "id long, customer_id long, date date, total_price decimal(12,2)")
    seg = {r.customer_id: r.segment for r in models.rfm_segments(fact, k=3).collect()}
    assert len(seg) == 60
    for kind in range(3):
        assert len({seg[c] for c in range(60) if c % 3 == kind}) == 1
    assert seg[0] == 1


def test_a_category_that_stopped_selling_is_forecast_low(spark):
    """Made-up series: one category sells every month, the other only in the first two of ten."""
    rows = [("a", t, 100.0) for t in range(24_000, 24_010)] + [("b", 24_000, 100.0), ("b", 24_001, 100.0)]
    series = spark.createDataFrame(rows, "product_category string, t long, y double")
    got = {r.product_category: r for r in models.trend_forecast(series, 1).collect()}
    assert float(got["a"].forecast_revenue) == 100 and float(got["b"].forecast_revenue) == 0
    assert got["b"].history_months == 10


def test_segments_do_not_depend_on_the_layout_of_the_input(spark, sf001):
    from kibble.sources.tables import read_warehouse

    wh = read_warehouse(spark, sf001)
    fact = wh["sales_fact"]
    one, other = (
        {r.customer_id: r.segment for r in models.rfm_segments(f).collect()} for f in (fact, fact.repartition(13, "total_price"))
    )
    assert one == other
    rows = models.with_non_buyers(models.rfm_segments(fact), wh["customer"]).collect()
    idle = {r.customer_id for r in rows if r.segment == 0}
    assert len(rows) == wh["customer"].count() and idle.isdisjoint(one) and idle | set(one) == {r.customer_id for r in rows}


def test_rating_model_held_out_accuracy(spark):
    """Made-up products whose rating follows price and reviews; the model generalizes to held-out rows."""
    rng = random.Random(5)
    prods, facts = [], []
    for i in range(400):
        price, reviews = rng.uniform(5, 200), rng.randint(0, 1000)
        rating = 1.0 + 3.0 * (price / 200) + 1.0 * (reviews / 1000) + rng.uniform(-0.05, 0.05)
        prods.append((i, rng.choice(["a", "b"]), D(f"{price:.2f}"), D("1.0"), D(f"{min(rating, 9.9):.1f}"), reviews, 10, 1))
        facts.append((i, i, dt.date(2024, 1, 1), 1, D("10.00")))
    product = spark.createDataFrame(prods, "id long, category string, price decimal(10,2), weight decimal(10,1), "
                                           "rating decimal(2,1), reviews int, available_quantity int, supplier_id long")
    fact = spark.createDataFrame(facts, "id long, product_id long, date date, sale_quantity int, total_price decimal(12,2)")
    feats = models.product_features(fact, product)
    train, test = feats.randomSplit([0.75, 0.25], seed=11)
    scored = models.rating_model(train).transform(test).collect()
    err = np.sqrt(np.mean([(r.rating - r.prediction) ** 2 for r in scored]))
    assert err < 0.1
    flagged = models.rating_outliers(fact, product).where("flagged").count()
    assert flagged < 40


def test_every_product_is_scored(spark, odd_dir):
    from kibble.sources.tables import read_warehouse

    wh = read_warehouse(spark, odd_dir)
    scored = models.rating_outliers(wh["sales_fact"], wh["product"])
    assert scored.count() == wh["product"].count()
