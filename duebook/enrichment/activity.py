"""Track each customer's latest receivables activity and reactivate dormant customers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook.functions.dates import timestamp
from duebook.operators.merge import update_from, update_where
from duebook.rules import DORMANT_TIMESTAMP


def last_activity(items: DataFrame, since: datetime) -> DataFrame:
    """Return each customer's latest item ``lastmod`` as ``lastaract``, considering only changes after ``since``."""
    return (
        items.filter(col("lastmod") > timestamp(since))
        .groupBy("custid")
        .agg(F.max("lastmod").alias("lastaract"))
    )


def stamp_activity(
    customers: DataFrame, items: DataFrame, since: datetime
) -> DataFrame:
    """Update ``lastaract`` from ``last_activity``. ``lastmod`` is unchanged, so delta feeds ignore the update."""
    return update_from(
        customers, last_activity(items, since), ["custid"], ["lastaract"]
    )


def reactivate_dormant_customers(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Flag dormant customers with newer activity and update their ``lastmod`` so the delta feed includes them.

    Their ``lastaract`` is set to the dormant sentinel timestamp to record the reactivation.
    """
    dormant_ts = timestamp(DORMANT_TIMESTAMP)
    should_reactivate = col("lastmod").eqNullSafe(dormant_ts) & (
        col("lastaract") > dormant_ts
    ).eqNullSafe(True)
    return update_where(
        customers.withColumn("reactivated", should_reactivate),
        col("reactivated"),
        {"lastaract": dormant_ts, "lastmod": timestamp(as_of)},
    )
