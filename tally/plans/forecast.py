"""Forecast of the quantity each product sells in the coming week, learned from the sales files.

A forecast blends four levels of the product's own past: its daily average over the last week, over
four and over eight weeks, and over the same weekday of the last four weeks. The shares of the
blend are learned from all products by linear regression on past weeks and add up to one, so a
product that always sold the same is forecast to go on so, whatever the others did.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.records import parse_sales_lines
from tally.plans.sales import accepted_sales, parsed_sales
from tally.sources.files import load_lines
from tally.sources.sinks import require_absent

WEEK = 7
# Days that the levels look back from the first learned week.
LEARNED_WEEKS, LOOK_BACK = 8, 56
LEVELS = ["week", "two_months", "weekday"]


def daily_series(records: DataFrame) -> tuple[DataFrame, dt.date, int]:
    """``product_id, average, sold`` per product, the last day of all sales, and the length of ``sold``.

    ``sold`` has the product's quantity on each of the latest days, 0 without sales; ``average`` is that
    of its whole history, without the last week. A busy product is summed per day first.
    """
    span = records.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).first()
    first, last = span["first"] or dt.date(1970, 1, 1), span["last"] or dt.date(1970, 1, 1)
    days = (last - first).days + 1
    length = min(days, LOOK_BACK + (LEARNED_WEEKS + 1) * WEEK)
    daily = records.groupBy("product_id", "dt").agg(F.sum(F.col("quantity").cast("double")).alias("quantity"))
    place = F.datediff("dt", F.lit(last)) + length - 1
    recent = F.map_from_entries(F.collect_list(F.when(place >= 0, F.struct(place, "quantity"))))
    earlier = F.sum(F.when(place < length - WEEK, F.col("quantity")).otherwise(0.0))
    sold = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda day: F.coalesce(F.try_element_at("recent", day), F.lit(0.0)))
    series = daily.groupBy("product_id").agg(recent.alias("recent"), (earlier / max(days - WEEK, 1)).alias("average"))
    return series.select("product_id", "average", sold.alias("sold")), last, length


def _average(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(values)


def with_levels(series: DataFrame, known: list[int]) -> DataFrame:
    """A row per product, number of ``known`` days and each of the seven days ``ahead`` of them, with its levels.

    ``actual`` is what was sold on that day, null where it lies in the future.
    """
    rows = series.withColumn("known", F.explode(F.array(*map(F.lit, known)))).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(WEEK))))
    day = F.col("known") + F.col("ahead") - 1

    def latest(days: int) -> Column:
        start = F.greatest(F.col("known") - days, F.lit(0))
        return _average(F.slice("sold", start + 1, F.col("known") - start))

    weekdays = F.filter(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda week: F.get("sold", day - week * WEEK)),
                        lambda quantity: quantity.isNotNull())
    return rows.select(
        "product_id", "average", "known", "ahead", F.get("sold", day).alias("actual"), latest(28).alias("month"),
        latest(WEEK).alias("week"), latest(56).alias("two_months"),
        F.when(F.size(weekdays) > 0, _average(weekdays)).otherwise(latest(28)).alias("weekday"))


def learn_shares(series: DataFrame, length: int, left_out_weeks: int = 0) -> list[float]:
    """Share of each of ``LEVELS`` in a forecast; what is left of one belongs to the four-week average.

    Errors are weighed against the size of the quantities they concern, so that neither large sellers nor
    single huge sales decide alone. Shares below zero are dropped and none sum to more than one, which
    keeps a forecast between the levels it blends. A history of less than two weeks teaches nothing, and
    the four-week average is used.
    """
    known = [length - WEEK * week for week in range(1 + left_out_weeks, 1 + left_out_weeks + LEARNED_WEEKS)]
    known = [days for days in known if days >= WEEK]
    if not known:
        return [0.0] * len(LEVELS)
    scale = F.lit(1)
    for level in ("actual", "month", *LEVELS):
        scale = scale + F.abs(level)
    rows = with_levels(series, known).select(
        *[(F.col(level) - F.col("month")).alias(level) for level in LEVELS],
        (F.col("actual") - F.col("month")).alias("label"), (1 / (scale * scale)).alias("weight"))
    vectors = VectorAssembler(inputCols=LEVELS, outputCol="features").transform(rows)
    model = LinearRegression(fitIntercept=False, weightCol="weight", solver="normal", regParam=1e-6).fit(vectors)
    shares = [max(0.0, float(share)) for share in model.coefficients]
    return [share / max(1.0, sum(shares)) for share in shares]


def blended(shares: list[float]) -> Column:
    """The forecast of a row of ``with_levels``."""
    forecast = F.col("month")
    for level, share in zip(LEVELS, shares):
        forecast = forecast + F.lit(share) * (F.col(level) - F.col("month"))
    return forecast


def forecast_week(records: DataFrame) -> DataFrame:
    """``product_id, dt, forecast`` for each product and each of the seven days after the last sale of all."""
    series, last, length = daily_series(records)
    shares = learn_shares(series, length)
    return with_levels(series, [length]).select(
        "product_id", F.date_add(F.lit(last), F.col("ahead")).alias("dt"), blended(shares).alias("forecast"))


def forecast_errors(records: DataFrame) -> DataFrame:
    """``model_error, average_error, model_relative, average_relative`` on the last seven known days.

    The blend is learned without those days and compared with each product's plain daily average. The
    relative errors are divided by the size of the average and the actual quantity, so that they tell about
    all products.
    """
    series, _, length = daily_series(records)
    shares = learn_shares(series, length, left_out_weeks=1)
    rows = with_levels(series, [max(length - WEEK, 1)]).where("actual is not null")
    model, average, scale = F.abs(blended(shares) - F.col("actual")), F.abs(F.col("average") - F.col("actual")), 1 + F.abs("average") + F.abs("actual")
    return rows.agg(F.avg(model).alias("model_error"), F.avg(average).alias("average_error"),
                    F.avg(model / scale).alias("model_relative"), F.avg(average / scale).alias("average_relative"))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity expected of each product on each day of the coming week."""
    return forecast_week(accepted_sales(parsed_sales(spark, tables_dir), ["dt", "product_id", "quantity"]))


def product_demand_forecast_job(spark: SparkSession, lines_path: str, output_path: str, errors_path: str,
                                text_files: bool = False) -> None:
    """Write the forecasts, and beside them the errors that the same method made in the last known week."""
    require_absent(spark, output_path, errors_path)
    records = accepted_sales(parse_sales_lines(load_lines(spark, lines_path, text_files)), ["dt", "product_id", "quantity"])
    forecast_errors(records).write.json(errors_path)
    forecast_week(records).write.parquet(output_path)
