"""Kaplan-Meier curves of many groups at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_table(ends: DataFrame, group: str, time: str, happened: Column, event_name: str = "events",
                   censored_name: str = "censored", share_name: str = "surviving") -> DataFrame:
    """One row per (group, time) at which an observation ends, with the share that lasts beyond it.

    An observation ends with the event where ``happened`` is true; otherwise it is cut off and only counts as at
    risk until then. Rows without a time are left out. Ends are first counted per time, so the windows
    that run through a group hold one row per distinct time, however many observations it has.
    """
    counts = (ends.where(F.col(time).isNotNull()).withColumn("_happened", F.coalesce(happened, F.lit(False)))
              .groupBy(group, time).agg(F.count_if("_happened").alias(event_name), F.count_if(~F.col("_happened")).alias(censored_name)))
    onwards = Window.partitionBy(group).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.partitionBy(group).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum(F.col(event_name) + F.col(censored_name)).over(onwards))
    lasting = (F.col("at_risk") - F.col(event_name)) / F.col("at_risk")
    return at_risk.select(group, time, "at_risk", event_name, censored_name, F.product(lasting).over(up_to).alias(share_name))
