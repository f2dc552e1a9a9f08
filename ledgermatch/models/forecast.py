"""Forecast daily cash receipts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, least, lit

from ledgermatch.functions.money import currency_code


def forecast_receipts(
    payments: DataFrame, as_of_date: dt.date, days: int = 28, history_weeks: int = 13
) -> DataFrame:
    """Forecast daily receipts per currency for the given number of ``days`` after ``as_of_date``.

    Receipts have weekly seasonality because banks book weekend transfers on Monday. Each forecast
    is the median for that weekday over recent weeks, which is robust to a single large payment.
    Days without payments count as 0, starting from the currency's first payment.
    """
    history_days = 7 * history_weeks
    age = datediff(lit(as_of_date), "payment_date")
    daily_totals = (
        payments.filter(col("payment_date") <= as_of_date)
        .groupBy(
            currency_code().alias("currency"),
            least(age, lit(history_days)).alias("age"),
        )
        .agg(F.sum("amount").cast("double").alias("received"))
    )
    histories = daily_totals.groupBy("currency").agg(
        expr("map_from_entries(collect_list(struct(age, received))) AS received"),
        expr(f"greatest(6, least(max(age), {history_days - 1})) AS oldest"),
    )
    weekday_medians = (
        histories.withColumn("age", expr("explode(sequence(0, oldest))"))
        .groupBy("currency", expr("7 - age % 7 AS first_ahead"))
        .agg(
            expr(
                "median(coalesce(try_element_at(received, age), 0)) AS forecast_amount"
            )
        )
    )
    return (
        weekday_medians.filter(col("first_ahead") <= days)
        .withColumn("ahead", expr(f"explode(sequence(first_ahead, {days}, 7))"))
        .withColumn("forecast_date", date_add(lit(as_of_date), "ahead"))
        .select("currency", "forecast_date", "forecast_amount")
    )
