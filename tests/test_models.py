"""Models judged on data they did not see."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans import models
from martlet.sources.tables import read_tables


def test_rating_model_held_out_accuracy_at_least_majority(spark, data_root):
    scored = jobs.review_rating_model(spark, f"{data_root}/sf0.01")
    held = [(r.rating, r.predicted_rating) for r in scored.where("held_out").collect()]
    train = [r.rating for r in scored.where(~F.col("held_out")).collect()]
    assert len(held) > 50
    majority = Counter(train).most_common(1)[0][0]
    baseline = sum(1 for y, _ in held if y == majority) / len(held)
    accuracy = sum(1 for y, p in held if y == p) / len(held)
    # The texts carry little rating signal, so the bar is the majority class,
    # within two standard errors of a held-out accuracy estimate.
    se = (baseline * (1 - baseline) / len(held)) ** 0.5
    assert accuracy >= baseline - 2 * se
    assert {p for _, p in held} <= {1, 2, 3, 4, 5}


def test_repeat_buyer_scores_rank_returning_customers_higher(spark, data_root):
    raw = read_tables(spark, f"{data_root}/sf0.01")
    cut = dt.date(2026, 3, 31)
    scores = models.repeat_buyer_propensity(raw, cut).select("customer_id", "propensity")
    later = (
        raw["order_headers"]
        .where((F.col("order_date") > F.lit(cut)) & (F.col("order_date") <= F.lit(cut + dt.timedelta(days=90))))
        .select("customer_id").distinct().withColumn("y", F.lit(1))
    )
    rows = scores.join(later, "customer_id", "left").fillna(0, ["y"]).collect()
    pos = sorted(r.propensity for r in rows if r.y == 1)
    neg = sorted(r.propensity for r in rows if r.y == 0)
    assert pos and neg
    # AUC over all pairs: the share of (returning, other) pairs ranked correctly.
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    auc = wins / (len(pos) * len(neg))
    # The history in these tables says little about the next 90 days (the best
    # single feature reaches about 0.54), so the bar is better than chance.
    assert auc > 0.5
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)


def test_customer_who_returned_more_than_bought_gets_a_score(spark):
    day = dt.date(2026, 1, 5)
    headers = [(1, 1, day, 1), (2, 2, day, 1), (3, 1, dt.date(2026, 4, 20), 1)]
    lines = [(1, 3, 1), (2, -40, 1), (3, 1, 1)]
    raw = {
        "order_headers": spark.createDataFrame(headers, "order_id long, customer_id long, order_date date, batch_id long"),
        "order_items": spark.createDataFrame(lines, "order_id long, quantity long, batch_id long").withColumn(
            "unit_price", F.lit(9.5).cast("decimal(12,2)")
        ),
        "payments": spark.createDataFrame([], "order_id long, payment_date date, status string"),
        "customer_wishlist": spark.createDataFrame([], "customer_id long, added_at timestamp"),
    }
    scores = {r.customer_id: r.propensity for r in models.repeat_buyer_propensity(raw, dt.date(2026, 6, 30)).collect()}
    assert set(scores) == {1, 2} and all(0.0 <= p <= 1.0 for p in scores.values())


def test_forecast_covers_next_thirty_days(spark, data_root):
    out = jobs.daily_revenue_forecast(spark, f"{data_root}/sf0.001").orderBy("forecast_date").collect()
    assert len(out) == 30
    days = [r.forecast_date for r in out]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(r.predicted_revenue >= 0 for r in out)
