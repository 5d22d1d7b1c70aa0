"""Demand forecasts: the law of constant sales, completeness, and held-out errors."""

import datetime as dt
import math
import os
import random

import pytest

from tally.plans import forecast
from tests.helpers import file_rows, write_table

START = dt.date(2026, 1, 1)


def records(spark, sold: dict[str, list[int]]):
    rows = [(START + dt.timedelta(day), product, quantity) for product, days in sold.items()
            for day, quantity in enumerate(days) if quantity]
    return spark.createDataFrame(rows, "dt date, product_id string, quantity int")


@pytest.mark.parametrize("days", [28, 60, 400])
def test_constant_sales_go_on(spark, days):
    rng = random.Random(days)
    sold = {f"P{i}": [rng.choice([0, 3, 50 * i, -2, 2 ** 31 - 1]) for _ in range(days)] for i in range(12)}
    sold |= {"steady": [7] * days, "large": [2 ** 31 - 1] * days, "growing": [day + 1 for day in range(days)]}
    found = forecast.forecast_week(records(spark, sold)).collect()
    week = {START + dt.timedelta(days + ahead) for ahead in range(7)}
    for product in sold:
        own = [row for row in found if row.product_id == product]
        assert {row.dt for row in own} == week and len(own) == 7
        assert all(math.isfinite(row.forecast) for row in own)
    for product, quantity in (("steady", 7), ("large", 2 ** 31 - 1)):
        assert all(abs(row.forecast - quantity) < 1e-6 * quantity for row in found if row.product_id == product)


@pytest.mark.parametrize("days", [1, 5, 9, 20])
def test_short_histories_are_forecast_too(spark, days):
    found = forecast.forecast_week(records(spark, {"a": [4] * days, "b": [0] * (days - 1) + [2]})).collect()
    assert len(found) == 14 and all(math.isfinite(row.forecast) for row in found)
    assert all(abs(row.forecast - 4) < 1e-9 for row in found if row.product_id == "a")


def test_learned_weekdays_beat_the_daily_average(spark, scratch):
    rng = random.Random(1)
    week = [10, 2, 2, 3, 5, 20, 30]
    sold = {f"P{i}": [(i + 1) * week[day % 7] + rng.randint(0, 2) for day in range(90)] for i in range(15)}
    errors = forecast.forecast_errors(records(spark, sold)).first()
    assert errors.model_error < 0.3 * errors.average_error and errors.model_relative < 0.3 * errors.average_relative

    lines = [row for day in range(90) for row in file_rows(f"s/{day}.csv", [f"C,{p},{own[day]}" for p, own in sold.items()], START + dt.timedelta(day))]
    write_table(spark, scratch, "sales_lines", lines)
    out, report = os.path.join(scratch, "forecast"), os.path.join(scratch, "errors")
    forecast.product_demand_forecast_job(spark, os.path.join(scratch, "sales_lines.parquet"), out, report)
    assert spark.read.parquet(out).count() == 15 * 7
    assert abs(spark.read.json(report).first().model_error - errors.model_error) < 1e-6


def test_no_sales_give_no_forecast(spark):
    assert forecast.forecast_week(spark.createDataFrame([], "dt date, product_id string, quantity int")).collect() == []
