"""Annual temperature seasonality per city."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.daily import city_days

DAYS_PER_YEAR = 365.25


def fit_seasons(observations: DataFrame, min_days: int = 180) -> DataFrame:
    """Fit an intercept and one annual harmonic to each city's daily temperatures by least squares.

    With two regressors the solution has a closed form in their covariances, so all cities are fitted with
    built-in aggregates. RMSE is computed from the residuals to avoid losing precision on a near-perfect fit.
    """
    angle = F.unix_date("day") * (2 * math.pi / DAYS_PER_YEAR)
    daily_temps = city_days(observations).select(
        "city_name",
        F.col("temp_celsius").alias("y"),
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
    )
    moments = {
        "days": F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in "csy"},
        **{pair: F.covar_pop(*pair) for pair in ("cc", "ss", "cs", "cy", "sy")},
    }
    city_window = Window.partitionBy("city_name")
    fitted = (
        daily_temps.withColumns(
            {name: moment.over(city_window) for name, moment in moments.items()}
        )
        .filter(F.col("days") >= min_days)
        .withColumn(
            "cos_term", F.expr("try_divide(cy * ss - sy * cs, cc * ss - cs * cs)")
        )
        .withColumn(
            "sin_term", F.expr("try_divide(sy * cc - cy * cs, cc * ss - cs * cs)")
        )
        .withColumn(
            "level_celsius", F.expr("mean_y - cos_term * mean_c - sin_term * mean_s")
        )
    )
    return fitted.groupBy(
        "city_name", "days", "level_celsius", "cos_term", "sin_term"
    ).agg(
        F.hypot("cos_term", "sin_term").alias("amplitude"),
        F.expr(
            "sqrt(avg(pow(y - level_celsius - cos_term * c - sin_term * s, 2))) AS rmse"
        ),
    )
