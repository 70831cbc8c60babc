"""Products whose number of transactions is far from what is usual for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before a day that tell what is usual.
USUAL_DAYS = 28


def unusual_volumes(daily: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Each product's transactions on each day from ``start`` to ``end``, and their change against the median of the 28 days before.

    ``daily`` are canonical daily rows; repeats count. Names that differ only in case or outer spaces
    are one product, and missing names are one too. A product has a row for every day, also without
    reports, so that one that falls silent shows. A group holds one number for each day at most.
    """
    first, last = F.date_sub(F.lit(start).cast("date"), USUAL_DAYS), F.lit(end).cast("date")
    product = F.lower(F.trim("products_brand")).alias("product")
    sums = daily.groupBy("provider", product, "day").agg(F.coalesce(F.sum("tr_count"), F.lit(0)).alias("n"))
    # Days outside the period only show that the product exists.
    by_day = F.map_from_entries(F.collect_list(F.when(F.col("day").between(first, last), F.struct("day", "n"))))
    days = sums.groupBy("provider", "product").agg(by_day.alias("by_day")).select("provider", "product", "by_day", F.explode(F.sequence(first, last)).alias("day"))
    counted = days.select("provider", "product", "day", F.coalesce(F.try_element_at("by_day", "day"), F.lit(0)).alias("transactions"))
    before = Window.partitionBy("provider", "product").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    usual = F.percentile("transactions", 0.5).over(before).alias("usual_transactions")
    change = F.when(F.col("usual_transactions") != 0, (F.col("transactions") - F.col("usual_transactions")) / F.col("usual_transactions") * 100)
    return counted.select("*", usual).where(F.col("day") >= F.lit(start).cast("date")).withColumn("change_percent", change)
