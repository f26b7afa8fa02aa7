"""Demand forecasting and price elasticity per category."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.times import week_start
from tillworks.operators.columns import named_struct
from tillworks.operators.products import PRODUCT, compute_modal_prices
from tillworks.operators.purchases import filter_in_catalog
from tillworks.workspace import materialize

TOTAL_HALF_LIFE_DAYS = 56
SHARE_HALF_LIFE_DAYS = 7
# Growth has a ridge penalty equivalent to one zero-growth observation a week away, and is damped per forecast day.
_GROWTH_PRIOR = 7**2
_GROWTH_DAMPING = 0.98
# A day with a log residual of this size gets half its weight in the next iteration.
_RESIDUAL_SCALE = 0.1
_ROBUST_FIT_ITERATIONS = 10
# A day below this fraction of the typical daily purchase count may consist of misdated rows.
_TRADING_SHARE = 0.1


def forecast_demand(
    purchases: DataFrame, catalog: DataFrame, cutoff_date: str, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual purchase counts per catalog category for the days after ``cutoff_date``.

    Weekly seasonality and trend are estimated from shop-wide totals, where they are least noisy. The
    total forecast is allocated by each category's recent share. The full history is used, with exponential decay.
    """
    cutoff = date.fromisoformat(cutoff_date)

    def date_at_offset(offset: int) -> str:
        return (cutoff + timedelta(offset)).isoformat()

    age = F.datediff(F.lit(cutoff), F.col("dt").cast("date"))
    purchases_in_range = purchases.where(F.col("dt") <= date_at_offset(horizon_days))
    counts = materialize(
        filter_in_catalog(purchases_in_range, catalog, "category")
        .groupBy("category", "dt")
        .count()
    )
    history = counts.where(age >= 0)
    totals_by_age = dict(history.groupBy(age).agg(F.sum("count")).collect())

    weighted_total = sum(
        total * 0.5 ** (days / SHARE_HALF_LIFE_DAYS)
        for days, total in totals_by_age.items()
    )
    share = F.sum(F.col("count") * F.pow(0.5, age / SHARE_HALF_LIFE_DAYS)) / (
        weighted_total or 1
    )
    daily_forecasts = [
        named_struct(dt=F.lit(date_at_offset(days_ahead)), shop_forecast=F.lit(total))
        for days_ahead, total in enumerate(
            _forecast_daily_totals(totals_by_age, horizon_days), start=1
        )
    ]
    return (
        catalog.select("category")
        .distinct()
        .join(history.groupBy("category").agg(share.alias("share")), "category", "left")
        .select("*", F.inline(F.array(*daily_forecasts)))
        .join(counts, ["category", "dt"], "left")
        .fillna(0, ["share", "count"])
        .select(
            "category",
            "dt",
            F.col("count").alias("actual_count"),
            (F.col("share") * F.col("shop_forecast")).alias("forecast_count"),
        )
    )


def _forecast_daily_totals(
    totals_by_age: dict[int, int], horizon_days: int
) -> list[float]:
    """Forecast daily totals using a damped trend and a weighted median level per weekday."""
    if not totals_by_age:
        return [0.0] * horizon_days
    days = _weighted_days(pd.Series(totals_by_age).sort_index())
    growth = _daily_growth(days[np.isfinite(days.log_total)])
    detrended = days.log_total + growth * days.age

    def forecast(days_ahead: int) -> float:
        same_weekday = days.age % 7 == -days_ahead % 7
        mask = (
            same_weekday if (same_weekday & days.is_trading).any() else days.is_trading
        )
        damped_horizon = sum(_GROWTH_DAMPING**day for day in range(days_ahead))
        return float(
            np.exp(
                _weighted_median(detrended[mask], days.weight[mask])
                + growth * damped_horizon
            )
        )

    return [forecast(days_ahead) for days_ahead in range(1, horizon_days + 1)]


def _weighted_days(totals: pd.Series) -> pd.DataFrame:
    """Return the ``age``, ``log_total`` and ``weight`` of each day.

    Missing days are zero-filled only from the first trading day onward. Earlier days are
    downweighted by their purchase count relative to a typical day.
    """
    typical_total = _weighted_median(totals, totals)
    first_trading_age = totals.index[totals >= _TRADING_SHARE * typical_total].max()
    totals = totals.reindex(
        totals.index.union(range(first_trading_age + 1)), fill_value=0
    )
    days = pd.DataFrame(
        {
            "age": totals.index,
            "log_total": np.log(totals.where(totals > 0)).fillna(-np.inf),
        }
    )
    days["is_trading"] = days.age <= first_trading_age
    days["weight"] = 0.5 ** (days.age / TOTAL_HALF_LIFE_DAYS) * (
        totals / typical_total
    ).mask(days.is_trading, 1)
    return days[days.weight > 0]


def _daily_growth(active_days: pd.DataFrame) -> float:
    """Fit the within-weekday slope of log totals, using iteratively reweighted least squares to downweight outliers."""
    weekday, weight, growth = active_days.age % 7, active_days.weight, 0.0
    for _ in range(_ROBUST_FIT_ITERATIONS):
        age, log_total = (
            values
            - (values * weight).groupby(weekday).transform("sum")
            / weight.groupby(weekday).transform("sum")
            for values in (active_days.age, active_days.log_total)
        )
        growth = -(weight * age * log_total).sum() / (
            (weight * age**2).sum() + _GROWTH_PRIOR
        )
        weight = active_days.weight / (
            1 + ((log_total + growth * age) / _RESIDUAL_SCALE) ** 2
        )
    return growth


def _weighted_median(values: pd.Series, weights: pd.Series) -> float:
    sorted_values = values.sort_values(kind="stable")
    return sorted_values[
        weights[sorted_values.index].cumsum() >= weights.sum() / 2
    ].iloc[0]


def price_elasticity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Regress log weekly purchases on log weekly price per category, with product fixed effects."""
    product_window = Window.partitionBy(*PRODUCT)
    log_price = F.log(F.col("price").cast("double"))
    log_sales = F.log("purchase_count")
    x, y = F.col("x"), F.col("y")
    product_stats = (
        compute_modal_prices(
            filter_in_catalog(purchases, catalog, *PRODUCT),
            *PRODUCT,
            week_start(F.col("dt")).alias("week")
        )
        .withColumn("x", log_price - F.avg(log_price).over(product_window))
        .withColumn("y", log_sales - F.avg(log_sales).over(product_window))
        .groupBy(*PRODUCT)
        .agg(
            F.count("*").alias("weeks"),
            F.sum(x * y).alias("xy"),
            F.sum(x * x).alias("xx"),
            (F.min("price") != F.max("price")).alias("price_varies"),
        )
    )
    return product_stats.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.sum("weeks").alias("observation_count"),
        F.when(F.bool_or("price_varies"), F.try_divide(F.sum("xy"), F.sum("xx"))).alias(
            "elasticity"
        ),
    )
