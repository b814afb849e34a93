"""Learned and fitted views: cancellation risk, demand forecast, age imputation.

All three train and score on Spark: features are DataFrame expressions, the
classifier is MLlib's logistic regression (distributed gradient steps), and
the forecast and imputation are closed-form aggregates per group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.matching import normalized as normalized_type
from aerolake.operators.enrich import sized_broadcast
from aerolake.operators.joins import null_safe_join
from aerolake.operators.latest import latest_per_pair
from aerolake.plans.legs import LegOptions, confirmed_legs
from aerolake.session import checkpoint_root
from aerolake.sources.tables import Tables

# ---------------------------------------------------------------------------
# Cancellation propensity

NUMERIC_FEATURES = ["events", "statuses", "waitlisted", "cancelled_before", "lead_days", "age_known", "age"]
CATEGORICAL_FEATURES = ["passenger_type", "destination"]


def pair_features(history: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Status-sequence features of every pair, as of its last confirmation.

    Only events before the pair's last CONFIRMED event and that event itself
    count, so a pair that is confirmed now and one that was confirmed and later
    cancelled are described the same way; an event that can't be placed before
    it might be the cancellation to predict.  Every pair with a confirmation
    gets a row.  ``label`` is 1 when the current status is CANCELLED, 0 when it
    is CONFIRMED, NULL otherwise.
    """
    known = history.where(F.col("uci").isNotNull())
    latest = latest_per_pair(known).select(
        "uci", "flight_id", F.col("bookingStatus").alias("current_status")
    )
    last_confirmed = (
        known.where(F.col("bookingStatus") == "CONFIRMED")
        .groupBy("uci", "flight_id")
        .agg(F.max("event_ts").alias("confirmed_at"))
    )
    prefix = known.join(last_confirmed, ["uci", "flight_id"]).where(
        (F.col("event_ts") < F.col("confirmed_at"))
        | ((F.col("bookingStatus") == "CONFIRMED") & F.col("event_ts").eqNullSafe(F.col("confirmed_at")))
    )
    status = F.col("bookingStatus")
    seq = prefix.groupBy("uci", "flight_id", "confirmed_at").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_distinct(status).cast("double").alias("statuses"),
        F.max(F.when(status == "WAITINGLIST", 1.0).otherwise(0.0)).alias("waitlisted"),
        F.max(F.when(status == "CANCELLED", 1.0).otherwise(0.0)).alias("cancelled_before"),
    )
    people = passengers.where(F.col("uci").isNotNull()).groupBy("uci").agg(
        F.max("age").alias("_age"), F.max("passengerType").alias("_ptype")
    )
    plausible = F.col("_age").between(0, 120)
    return (
        seq.join(latest, ["uci", "flight_id"])
        .join(flights.select("flight_id", "departureDate", "destinationCountry"), "flight_id", "left")
        .join(people, "uci", "left")
        .select(
            "uci",
            "flight_id",
            "destinationCountry",
            "events",
            "statuses",
            "waitlisted",
            "cancelled_before",
            F.coalesce(
                (F.unix_micros("departureDate") - F.unix_micros("confirmed_at")) / F.lit(86_400_000_000.0),
                F.lit(0.0),
            ).alias("lead_days"),
            F.when(plausible, 1.0).otherwise(0.0).alias("age_known"),
            F.when(plausible, F.col("_age").cast("double")).otherwise(0.0).alias("age"),
            F.coalesce(normalized_type(F.col("_ptype")), F.lit("UNKNOWN")).alias("passenger_type"),
            F.coalesce(F.col("destinationCountry"), F.lit("UNKNOWN")).alias("destination"),
            F.when(F.col("current_status") == "CANCELLED", 1.0)
            .when(F.col("current_status") == "CONFIRMED", 0.0)
            .alias("label"),
        )
    )


def cancellation_model(training: DataFrame, max_iter: int = 50, reg: float = 0.01):
    """Fit a regularized logistic regression on labelled pair features."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    numeric = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True)
    features = VectorAssembler(
        inputCols=["numeric"] + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    classifier = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=indexers + [encoder, numeric, scaler, features, classifier]).fit(training)


def score_pairs(model, pairs: DataFrame) -> DataFrame:
    scored = model.transform(pairs)
    return scored.withColumn("p_cancel", vector_to_array(F.col("probability"))[1])


def propensity_of(history: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """P(cancelled) for each current confirmed leg, learned from resolved pairs.

    Training uses every pair that was confirmed at some point and is now
    either confirmed or cancelled; scoring covers every pair of a known
    passenger that is confirmed now, on any carrier.
    """
    # Training and scoring both read the features: checkpoint them once.
    checkpoint_root(history.sparkSession)
    features = pair_features(history, flights, passengers).checkpoint(eager=True)
    model = cancellation_model(features.where(F.col("label").isNotNull()))
    return score_pairs(model, features.where("label = 0")).select(
        "uci", "flight_id", "destinationCountry", F.col("p_cancel").alias("cancel_probability")
    )


# ---------------------------------------------------------------------------
# Weekly demand forecast


def weekly_demand(legs: DataFrame) -> DataFrame:
    """Confirmed legs per destination country and complete Monday-starting booking week.

    The week of the newest booking counts only when that booking was made on
    its Sunday; before that, more bookings are still to come.
    """
    booked = legs.where(F.col("event_ts").isNotNull())
    newest = booked.agg(F.to_date(F.date_trunc("week", F.date_add(F.max("event_ts"), 1))).alias("_open"))
    week = F.to_date(F.date_trunc("week", "event_ts"))
    return (
        booked.withColumn("week", week)
        .groupBy("destinationCountry", "week")
        .agg(F.count(F.lit(1)).cast("double").alias("passengers"))
        .join(F.broadcast(newest), F.col("week") < F.col("_open"))
        .drop("_open")
    )


def trend_forecast(series: DataFrame, horizon: int = 4, half_life_weeks: float = 8.0) -> DataFrame:
    """Weighted least-squares trend per country over all its weeks, projected ahead.

    ``series`` has ``destinationCountry, week, passengers``; weeks without
    legs count as zero, from the first week of the whole series to its last.
    A week weighs half as much as one ``half_life_weeks`` later.  The fit
    needs only sums per country, and forecasts are clipped at zero.
    """
    ends = series.agg(F.min("week").alias("first"), F.max("week").alias("last")).first()
    if ends["last"] is None:
        return series.sparkSession.createDataFrame(
            [], "destinationCountry string, week date, forecast_passengers double, fitted_weeks int"
        )
    weeks = (ends["last"] - ends["first"]).days // 7 + 1
    first = F.lit(ends["first"])
    grid = (
        series.select("destinationCountry")
        .distinct()
        .select("destinationCountry", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("x"))
        .withColumn("week", F.date_add(first, F.col("x") * 7))
    )
    observed = null_safe_join(grid, series, ["destinationCountry", "week"], "left").withColumn(
        "y", F.coalesce(F.col("passengers"), F.lit(0.0))
    )
    x, y = F.col("x").cast("double"), F.col("y")
    w = F.pow(F.lit(0.5), (F.lit(weeks - 1) - x) / half_life_weeks)
    fit = observed.groupBy("destinationCountry").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("s"),
        F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"),
        F.sum(w * x * y).alias("sxy"),
    )
    denom = F.col("s") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("n") > 1, (F.col("s") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("s")
    )
    ahead = F.sequence(F.lit(weeks), F.lit(weeks + horizon - 1))
    return fit.select(
        "destinationCountry", "slope", "intercept", "n", F.explode(ahead).alias("x")
    ).select(
        "destinationCountry",
        F.date_add(first, F.col("x") * 7).alias("week"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast_passengers"),
        F.col("n").cast("int").alias("fitted_weeks"),
    )


# ---------------------------------------------------------------------------
# Age imputation


# Fewer known ages than this say too little about a type's travellers to one country.
MIN_KNOWN_AGES = 5


def impute_ages(
    passengers: DataFrame, history: DataFrame, flights: DataFrame, min_known: int = MIN_KNOWN_AGES
) -> DataFrame:
    """Fill missing or implausible ages from passenger type and main destination.

    A passenger's travel pattern is the destination country of most of its
    current confirmed legs (any carrier).  The imputed age is the median
    known age of passengers of the same type and pattern when at least
    ``min_known`` ages are known, backing off to the type alone and then to
    everyone.  Medians use Spark's quantile sketch.
    """
    confirmed = latest_per_pair(history.where(F.col("uci").isNotNull())).where(
        F.col("bookingStatus") == "CONFIRMED"
    )
    per_country = (
        confirmed.join(flights.select("flight_id", "destinationCountry"), "flight_id")
        .where(F.col("destinationCountry").isNotNull())
        .groupBy("uci", "destinationCountry")
        .agg(F.count(F.lit(1)).alias("_legs"))
    )
    top = Window.partitionBy("uci").orderBy(F.col("_legs").desc(), F.col("destinationCountry").asc())
    pattern = (
        per_country.withColumn("_r", F.row_number().over(top))
        .where("_r = 1")
        .select("uci", F.col("destinationCountry").alias("main_destination"))
    )
    people = passengers.withColumn("ptype", F.coalesce(normalized_type(F.col("passengerType")), F.lit("UNKNOWN")))
    people = people.join(pattern, "uci", "left")
    known = people.where(F.col("age").between(0, 120))
    median = F.percentile_approx("age", F.lit(0.5), 10_000)
    by_both = known.groupBy("ptype", "main_destination").agg(median.alias("_m2"), F.count(F.lit(1)).alias("_n2"))
    by_type = known.groupBy("ptype").agg(median.alias("_m1"))
    overall = known.agg(median.alias("_m0")).first()["_m0"]
    # One row per type and country: broadcast, so that the many adults are not shuffled to one task.
    by_both, by_type = sized_broadcast(by_both)[0], sized_broadcast(by_type)[0]
    enriched = null_safe_join(people, by_both, ["ptype", "main_destination"], "left").join(by_type, "ptype", "left")
    plausible = F.col("age").between(0, 120)
    imputed = (
        F.when(plausible, F.col("age"))
        .when(F.col("_m2").isNotNull() & (F.col("_n2") >= min_known), F.col("_m2"))
        .when(F.col("_m1").isNotNull(), F.col("_m1"))
        .otherwise(F.lit(overall))
    )
    source = (
        F.when(plausible, F.lit("known"))
        .when(F.col("_m2").isNotNull() & (F.col("_n2") >= min_known), F.lit("type_and_destination"))
        .when(F.col("_m1").isNotNull(), F.lit("type"))
        .otherwise(F.lit("overall"))
    )
    return enriched.select(
        "uci",
        "passengerType",
        "age",
        "main_destination",
        imputed.cast("long").alias("imputed_age"),
        source.alias("age_source"),
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def cancellation_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each current confirmed leg ends cancelled."""
    t = Tables(spark, tables_dir)
    return propensity_of(t.history, t.flights, t.passengers)


def demand_forecast_by_country(spark: SparkSession, tables_dir: str, horizon: int = 4) -> DataFrame:
    """Confirmed passengers per destination country for the coming booking weeks."""
    t = Tables(spark, tables_dir)
    legs = confirmed_legs(t.history, t.flights, t.passengers, LegOptions())
    return trend_forecast(weekly_demand(legs), horizon)


def impute_missing_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored passengers with missing or implausible ages filled in."""
    t = Tables(spark, tables_dir)
    return impute_ages(t.passengers, t.history, t.flights)
