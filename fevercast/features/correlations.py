"""Lagged correlations between weekly cases and climate factors, used to choose feature lags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.features.cases import aggregate_weekly_cases
from fevercast.features.climate import compute_weekly_mean
from fevercast.operators.frames import union_by_name
from fevercast.sources.stored import TableSource

MIN_PAIRS = 3
MIN_SPAN = 1e-9


def _correlation_agg(factor: str) -> Column:
    """Build an aggregate of the pair count and correlation with ``cases`` over rows where ``factor`` is not null."""
    x = F.col(factor)
    y = F.when(F.col(factor).isNotNull(), F.col("cases"))
    both_vary = (F.max(x) - F.min(x) >= MIN_SPAN) & (F.max(y) - F.min(y) >= MIN_SPAN)
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    return F.struct(
        F.lit(factor).alias("driver"),
        F.count(x).alias("pairs"),
        correlation.alias("correlation"),
    )


def _correlate_factors(pairs_df: DataFrame, *factors: str) -> DataFrame:
    by_lag_df = pairs_df.groupBy("district_id", "lag_weeks").agg(
        F.array(*map(_correlation_agg, factors)).alias("factors")
    )
    return by_lag_df.select("district_id", "lag_weeks", F.inline("factors"))


def compute_lagged_correlations(tables: TableSource, max_lag: int = 16) -> DataFrame:
    """Compute per-district Pearson correlations of cases with heat, rain and sea anomaly at lags 0 to ``max_lag``.

    Lags are in calendar weeks. Pairs are generated after the last shuffle of weekly rows, so the exploded data, which
    has ``max_lag + 1`` times as many rows, is never shuffled.
    """
    keys = ["district_id"]
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    cases_df = aggregate_weekly_cases(
        tables.read("strain_weeks"), keys=keys
    ).withColumn("cases", F.col("cases").cast("double"))
    heat_df = compute_weekly_mean(tables.read("temperature"), "dbt_max", keys=keys)
    rain_df = compute_weekly_mean(
        tables.read("rainfall"), "rainfall_amt_total", keys=keys
    )
    weekly_df = (
        union_by_name([cases_df, heat_df, rain_df])
        .groupBy("district_id", "week_start")
        .agg(
            F.max("cases").alias("cases"),
            F.max("dbt_max").alias("heat"),
            F.max("rainfall_amt_total").alias("rain"),
        )
    )

    # Weeks are unique per district, so the array size is bounded by the number of calendar weeks, and a lag of up to
    # max_lag weeks is an array offset of at most max_lag.
    history = F.sort_array(
        F.collect_list(F.struct("week_start", "cases", "heat", "rain"))
    )
    weather_pairs_df = (
        weekly_df.groupBy("district_id")
        .agg(history.alias("history"))
        .select("*", F.posexplode("history").alias("place", "now"))
        .filter(F.col("now.cases").isNotNull())
        .withColumn("places_back", lags)
        .select(
            "district_id",
            "now",
            F.get("history", F.col("place") - F.col("places_back")).alias("earlier"),
        )
        .withColumn(
            "lag_weeks",
            (F.datediff("now.week_start", "earlier.week_start") / 7).cast("int"),
        )
        .filter(F.col("lag_weeks") <= max_lag)
        .select("district_id", "lag_weeks", "now.cases", "earlier.heat", "earlier.rain")
    )

    # The sea anomaly has one value per week regardless of the number of districts, so it is safe to broadcast.
    lagged_sea_df = (
        compute_weekly_mean(tables.read("sea_surface"), "ssta")
        .select("week_start", F.col("ssta").alias("sea"), lags.alias("lag_weeks"))
        .withColumn("week_start", F.date_add("week_start", F.col("lag_weeks") * 7))
    )
    sea_pairs_df = cases_df.dropna(subset="cases").join(
        F.broadcast(lagged_sea_df), "week_start"
    )

    correlations_df = union_by_name(
        [
            _correlate_factors(weather_pairs_df, "heat", "rain"),
            _correlate_factors(sea_pairs_df, "sea"),
        ]
    )
    valid_df = correlations_df.filter(F.col("pairs") >= MIN_PAIRS)
    return valid_df.select("district_id", "driver", "lag_weeks", "pairs", "correlation")
