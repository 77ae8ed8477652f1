"""Learned reports: anomaly scores of receipt series and a demand forecast.

Both work on per-group daily aggregates and learn per-group statistics with
mergeable aggregates (quantile sketches, sums), joined back on the group key.
A group's statistics are one row, so the joins carry small sides and no
group's history is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.operators.reports import live_lines

SERIES = ["tenant", "idempresa", "caixa"]
METRICS = ["sales", "cancelled", "valor", "void_rate", "gaps"]


def series_daily_activity(headers: DataFrame) -> DataFrame:
    """Per receipt series and local day: live and cancelled receipts, takings, void rate, gaps.

    ``gaps`` counts numbers missing inside the day's own number range.
    """
    n = F.col("numccf").try_cast("bigint")
    daily = headers.groupBy(*SERIES, F.to_date("data").alias("day")).agg(
        F.count_if(~F.col("cancelado")).alias("sales"),
        F.count_if(F.col("cancelado")).alias("cancelled"),
        F.coalesce(F.sum(F.when(~F.col("cancelado"), F.col("valor"))), F.lit(0))
        .cast("double").alias("valor"),
        (F.max(n) - F.min(n) + 1 - F.count_distinct(n)).alias("gaps"))
    return daily.withColumn(
        "void_rate", F.col("cancelled") / (F.col("sales") + F.col("cancelled")))


def sales_anomaly_scores(headers: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of each series' daily activity against the series' own history.

    Per series and metric the median and the median absolute deviation are
    estimated with ``percentile_approx`` (mergeable sketches); a day's score
    is its largest absolute robust z-score, and days above ``threshold`` are
    flagged.
    """
    daily = series_daily_activity(headers)
    med = daily.groupBy(*SERIES).agg(
        *[F.percentile_approx(F.col(m).cast("double"), 0.5, 1000).alias(f"{m}_med")
          for m in METRICS])
    dev = daily.join(med, SERIES).select(
        *SERIES, *[F.abs(F.col(m) - F.col(f"{m}_med")).alias(f"{m}_dev") for m in METRICS])
    mad = dev.groupBy(*SERIES).agg(
        *[F.percentile_approx(f"{m}_dev", 0.5, 1000).alias(f"{m}_mad") for m in METRICS],
        *[F.avg(f"{m}_dev").alias(f"{m}_mean_dev") for m in METRICS])
    scored = daily.join(med, SERIES).join(mad, SERIES)
    zs = []
    for m in METRICS:
        scale = F.coalesce(F.nullif(F.col(f"{m}_mad") * 1.4826, F.lit(0.0)),
                           F.nullif(F.col(f"{m}_mean_dev") * 1.2533, F.lit(0.0)), F.lit(1.0))
        zs.append(((F.col(m) - F.col(f"{m}_med")) / scale).alias(f"z_{m}"))
    out = scored.select(*SERIES, "day", *METRICS, *zs)
    score = F.greatest(*[F.abs(F.col(f"z_{m}")) for m in METRICS])
    return (out.withColumn("score", score)
            .withColumn("anomaly", F.col("score") > threshold))


def demand_forecast(lines: DataFrame, headers: DataFrame, horizon: int = 14,
                    weeks: int = 4) -> DataFrame:
    """Daily unit-sales forecast per company and product for ``horizon`` days.

    Weekday-seasonal average: the forecast for a future day is the mean of the
    units sold on the same weekday during the last ``weeks`` weeks before the
    company's last sales day, or since its first sale if that is later. Days
    without sales count as zero. A weekday that has not occurred since the
    first sale gets the mean of all days. Only products sold in that time get
    a forecast.
    """
    live = live_lines(lines, headers)
    last = live.groupBy("tenant", "idempresa").agg(
        F.max("data").alias("last_day"),
        F.least(F.lit(7 * weeks), F.date_diff(F.max("data"), F.min("data")) + 1).alias("days"))
    recent = (live.join(last.drop("days"), ["tenant", "idempresa"])
              .where(F.col("data") > F.date_sub("last_day", 7 * weeks)))
    product = ["tenant", "idempresa", "codproduto"]
    per_weekday = recent.groupBy(*product, F.dayofweek("data").alias("dow")).agg(F.sum("qtd").alias("units"))
    future = last.select("tenant", "idempresa", "last_day", "days", F.explode(F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("day"))
    # The weekday's latest date lies so many days before the last sales day, and the others by weeks before it.
    back = F.pmod(F.dayofweek("last_day") - F.dayofweek("day"), F.lit(7))
    future = future.select("tenant", "idempresa", "days", "day", F.dayofweek("day").alias("dow"),
                           F.ceil((F.col("days") - back) / 7).alias("times"))
    grid = per_weekday.groupBy(*product).agg(F.sum("units").alias("total")).join(future, ["tenant", "idempresa"])
    mean = (F.when(F.col("times") > 0, F.coalesce("units", F.lit(0)) / F.greatest("times", F.lit(1)))
            .otherwise(F.col("total") / F.col("days")))
    return (grid.join(per_weekday, [*product, "dow"], "left")
            .select(*product, "day", mean.cast("decimal(25,4)").alias("forecast_units")))
