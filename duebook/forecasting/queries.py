"""Predefined forecast queries over a directory of tables. Models are stored in a temporary workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.forecasting import jobs
from duebook.functions.dates import DayWindow
from duebook.workspace import open_temp_workspace


def days_to_pay_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2016, 2, 1),
    evaluate_before: date = date(2016, 4, 1),
) -> DataFrame:
    """Forecast days to pay for invoices dated on or after ``cutoff``, for cash planning."""
    return jobs.forecast_days_to_pay(
        *open_temp_workspace(spark, data_dir), cutoff, evaluate_before
    )


def slow_payment_risk(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2016, 2, 15),
    last: date = date(2016, 5, 15),
) -> DataFrame:
    """Score invoices dated ``first`` through ``last`` with the probability of staying unpaid for over 45 days."""
    return jobs.score_slow_payment(
        *open_temp_workspace(spark, data_dir), DayWindow.through(first, last)
    )
