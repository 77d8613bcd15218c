"""Operators on savings rates over time: when saving set in, and how revisions moved the figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.functions.timestamps import iso_year, utc_date
from gridweek.operators.consumption import publications, with_zone_region


def regional_rates(current: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Weekly savings ``rate`` per region and segment, over zones with both measures."""
    both = current.where(F.col("conso_tr").isNotNull() & F.col("conso_tn").isNotNull())
    sums = with_zone_region(both, zones, regions).groupBy("region", "segment", "date_debut").agg(
        F.sum("conso_tr").alias("actual"), F.sum("conso_tn").alias("normal")
    )
    return sums.where(F.col("normal") != 0).select(
        "region", "segment", "date_debut", (1 - F.col("actual") / F.col("normal")).alias("rate")
    )


def savings_onset(rates: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """The week that best splits each series of rates into two levels.

    A split's error is the sum of squared differences to the mean of each side.
    It follows from running sums, so a series is passed over once. The earliest
    week wins among splits whose errors differ by less than ``rel_tol`` of the
    series' total squared deviation. A series of one week has no split.
    """
    series = "PARTITION BY region, segment"
    splits = (
        rates.selectExpr("*", f"avg(rate) OVER ({series}) AS middle", f"count(*) OVER ({series}) AS n_weeks")
        .selectExpr(
            "*",
            f"sum((rate - middle) * (rate - middle)) OVER ({series}) AS deviation",
            f"sum(rate - middle) OVER ({series}) AS total",
            f"row_number() OVER ({series} ORDER BY date_debut) - 1 AS n_before",
            f"""sum(rate - middle) OVER ({series} ORDER BY date_debut
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before""",
        )
        .selectExpr(
            "*",
            """CASE WHEN n_before > 0 THEN deviation - before * before / n_before
                 - (total - before) * (total - before) / (n_weeks - n_before) END AS error""",
        )
        .selectExpr("*", f"min(error) OVER ({series}) AS least")
    )
    ties = F.col("error") - F.col("least") <= rel_tol * F.col("deviation")
    sides = F.struct(
        F.col("date_debut").alias("onset"),
        F.expr("middle + before / n_before").alias("rate_before"),
        F.expr("middle + (total - before) / (n_weeks - n_before)").alias("rate_after"),
    )
    best = splits.groupBy("region", "segment").agg(F.max("n_weeks").alias("n_weeks"), F.min(F.when(ties, sides)).alias("best"))
    return best.select(
        "region", "segment", "n_weeks", "best.*", F.expr("best.rate_after - best.rate_before").alias("shift")
    )


def rate_vintages(weekly: DataFrame) -> DataFrame:
    """Yearly savings rate per segment as it was known at the end of each publication month (UTC).

    A version counts from the month it was published until the month of the next
    one. Its figures are added in the first and taken off in the second, and a
    running sum over the months gives every vintage, without a copy of the data
    for each. Versions with a null measure add nothing, but end the one before.
    """
    month = F.trunc(utc_date(F.col("date_publication")), "month")
    spans = publications(weekly).withColumn("month", month).selectExpr(
        "segment",
        "date_debut",
        "row.conso_tr AS actual",
        "row.conso_tn AS normal",
        "month AS first_month",
        "lead(month) OVER (PARTITION BY zone_id, segment, date_debut ORDER BY date_publication) AS next_month",
    )
    counted = spans.where("actual IS NOT NULL AND normal IS NOT NULL").withColumn("year", iso_year("date_debut"))
    changes = counted.selectExpr(
        "segment",
        "year",
        "actual",
        "normal",
        "explode(array(struct(first_month AS vintage, 1 AS sign), struct(next_month AS vintage, -1 AS sign))) AS at",
    ).where("at.vintage IS NOT NULL")
    # Decimals add up exactly, so nothing is left over of figures taken off again.
    monthly = changes.groupBy("segment", "year", "at.vintage").agg(
        F.sum("at.sign").alias("figures"),
        *(F.sum(F.expr(f"cast({c} AS decimal(28, 9)) * at.sign")).alias(c) for c in ("actual", "normal")),
    )
    # The months hang on each segment and year as an array: a few thousand rows at any size of the data.
    span = weekly.agg(F.min(month).alias("first"), F.max(month).alias("last")).first()
    months = F.sequence(*(F.lit(day).cast("date") for day in span), F.expr("INTERVAL 1 MONTH"))
    grid = monthly.select("segment", "year").distinct().withColumn("vintage", F.explode(months))
    until_here = "OVER (PARTITION BY segment, year ORDER BY vintage)"
    states = (
        grid.join(monthly, ["segment", "year", "vintage"], "left")
        .selectExpr(
            "vintage",
            "segment",
            "cast(year AS int) AS year",
            f"sum(figures) {until_here} AS n_figures",
            f"cast(sum(actual) {until_here} AS double) AS actual",
            f"cast(sum(normal) {until_here} AS double) AS normal",
        )
    )
    rate = F.when(F.col("normal") != 0, 1 - F.col("actual") / F.col("normal"))
    return states.where("n_figures > 0").withColumn("savings_rate", rate)
