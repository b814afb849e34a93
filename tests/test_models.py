"""Fitted views checked on held-out rows or on series with a known answer."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aerolake.plans import models
from aerolake.sources.tables import Tables


def _split(df, cols):
    bucket = F.abs(F.xxhash64(*cols)) % 5
    return df.where(bucket != 0), df.where(bucket == 0)


def test_cancellation_model_beats_chance_on_held_out_pairs(spark, sf001):
    t = Tables(spark, sf001)
    labelled = models.pair_features(t.history, t.flights, t.passengers).where("label IS NOT NULL")
    train, test = _split(labelled, ["uci", "flight_id"])
    model = models.cancellation_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.55


def test_propensity_scores_every_current_confirmed_leg(spark, sf001):
    from aerolake.plans.status import confirmed_bookings

    scores = models.cancellation_propensity(spark, sf001)
    legs = confirmed_bookings(spark, sf001).where("uci IS NOT NULL").select("uci", "flight_id")
    assert scores.select("uci", "flight_id").exceptAll(legs).isEmpty()
    assert scores.count() == legs.count()
    assert scores.where("cancel_probability < 0 OR cancel_probability > 1").isEmpty()


def test_features_do_not_see_the_cancellation(spark):
    at = lambda day: dt.datetime(2019, 5, day)
    history = [("a", "CONFIRMED", "f", at(1)), ("a", "CANCELLED", "f", None), ("b", "CONFIRMED", "f", at(1)),
               ("c", "WAITINGLIST", "f", at(1)), ("c", "CONFIRMED", "f", at(2)), ("c", "CANCELLED", "f", at(3))]
    flights = spark.createDataFrame([("f", at(9), "X")], "flight_id string, departureDate timestamp, destinationCountry string")
    people = spark.createDataFrame([], "uci string, age long, passengerType string")
    rows = models.pair_features(
        spark.createDataFrame(history, "uci string, bookingStatus string, flight_id string, event_ts timestamp"), flights, people
    ).collect()
    assert {r.uci: (r.events, r.cancelled_before, r.waitlisted) for r in rows} == {"a": (1, 0, 0), "b": (1, 0, 0), "c": (2, 0, 1)}


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    from aerolake.plans.insights import ANY_FLIGHT
    from aerolake.plans.legs import confirmed_legs

    t = Tables(spark, sf001)
    series = models.weekly_demand(confirmed_legs(t.history, t.flights, t.passengers, ANY_FLIGHT)).toPandas()
    weeks = sorted(series["week"].unique())
    error, naive = 0.0, 0.0
    for cut in (-10, -7, -4):
        past = series[series["week"] <= weeks[cut - 1]]
        got = models.trend_forecast(spark.createDataFrame(past, "destinationCountry string, week date, passengers double"), 3).toPandas()
        truth = series[series["week"].isin(weeks[cut : cut + 3])]
        both = got.merge(truth, on=["destinationCountry", "week"], how="left").fillna({"passengers": 0.0})
        last = past[past["week"] == weeks[cut - 1]].set_index("destinationCountry")["passengers"]
        error += (both["forecast_passengers"] - both["passengers"]).abs().sum()
        naive += (both["destinationCountry"].map(last).fillna(0.0) - both["passengers"]).abs().sum()
    assert error < naive


def test_demand_leaves_out_the_running_week(spark):
    days = [dt.datetime(2019, 7, d) for d in (1, 7, 8, 10)]
    demand = lambda ds: models.weekly_demand(spark.createDataFrame([("X", d) for d in ds], "destinationCountry string, event_ts timestamp"))
    assert [(r.week, r.passengers) for r in demand(days).collect()] == [(dt.date(2019, 7, 1), 2)]
    assert demand([*days, dt.datetime(2019, 7, 14, 12)]).count() == 2


def test_trend_forecast_continues_a_straight_line(spark):
    start = dt.date(2019, 1, 7)
    rows = [("A", start + dt.timedelta(weeks=i), 10.0 + 2 * i) for i in range(12)]
    rows += [(None, start + dt.timedelta(weeks=i), 5.0) for i in range(12)]
    series = spark.createDataFrame(rows, "destinationCountry string, week date, passengers double")
    got = {(r.destinationCountry, r.week): r.forecast_passengers for r in models.trend_forecast(series, horizon=2).collect()}
    assert got[("A", start + dt.timedelta(weeks=12))] == pytest.approx(34.0)
    assert got[("A", start + dt.timedelta(weeks=13))] == pytest.approx(36.0)
    assert got[(None, start + dt.timedelta(weeks=12))] == pytest.approx(5.0)


def test_imputed_ages_beat_one_overall_median_on_held_out_passengers(spark, sf001):
    t = Tables(spark, sf001)
    known = t.passengers.where("uci IS NOT NULL AND age BETWEEN 0 AND 120")
    keep, hide = _split(known, ["uci"])
    masked = keep.unionByName(hide.withColumn("age", F.lit(None).cast("long")))
    imputed = models.impute_ages(masked, t.history, t.flights)
    truth = hide.select("uci", F.col("age").alias("true_age")).distinct()
    scored = imputed.join(truth, "uci")
    overall = keep.approxQuantile("age", [0.5], 0.0)[0]
    mae = scored.agg(F.avg(F.abs(F.col("imputed_age") - F.col("true_age")))).first()[0]
    baseline = scored.agg(F.avg(F.abs(F.lit(overall) - F.col("true_age")))).first()[0]
    assert mae < baseline


def test_sampled_report_with_the_whole_history_is_the_report(spark, sf001):
    from aerolake.plans import insights, reports

    t = Tables(spark, sf001)
    sampled = insights.sampled_report_of(t.history, t.flights, t.passengers, fraction=1.0).drop("sample_fraction")
    full = reports.report_country_weekday_season(spark, sf001)
    assert [tuple(r) for r in sampled.collect()] == [tuple(r) for r in full.collect()]


def test_pair_sample_keeps_or_drops_whole_pairs(spark, sf001):
    from aerolake.plans import insights

    history = Tables(spark, sf001).history
    sample = insights.pair_sample(history, 0.5)
    per_pair = history.groupBy("uci", "flight_id").agg(F.count(F.lit(1)).alias("all_rows"))
    kept = sample.groupBy("uci", "flight_id").agg(F.count(F.lit(1)).alias("kept_rows"))
    joined = per_pair.join(kept, per_pair["uci"].eqNullSafe(kept["uci"]) & (per_pair["flight_id"] == kept["flight_id"]))
    assert joined.where("kept_rows != all_rows").count() == 0
    share = kept.count() / per_pair.count()
    assert 0.4 < share < 0.6
