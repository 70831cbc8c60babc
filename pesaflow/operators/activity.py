"""How active phone numbers are: who used a provider lately, and how much a number sends within a day's length."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import providers as reg
from .subscribers import phone_number

#: Lengths, in days, of the periods in which different numbers are counted.
SPANS = (1, 30, 90)
DAY_SECONDS = 24 * 60 * 60


def active_numbers(txns: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """For each provider and day from ``start`` to ``end``: different numbers that day, and within 30 and 90 days up to it.

    ``txns`` are canonical transactions with a valid time. A number counts from a day on which it is
    active until the span has passed or it is active again, so its periods never overlap. Adding up
    those that begin and end gives exact counts, and each number's day is handled once, not once a span.
    """
    numbers = F.explode(F.array(phone_number("sender"), phone_number("recipient"))).alias("number")
    active = txns.select("provider", "day", numbers).where((F.col("day") <= F.lit(end).cast("date")) & F.col("number").isNotNull()).distinct()
    again = F.lead("day").over(Window.partitionBy("provider", "number").orderBy("day"))
    begins = F.struct("day", *[F.lit(1).alias(f"n{s}") for s in SPANS])
    ends = [F.struct(F.least(F.date_add("day", s), "again").alias("day"), *[F.lit(-1 if s == other else 0).alias(f"n{other}") for other in SPANS]) for s in SPANS]
    changes = active.withColumn("again", again).select("provider", F.explode(F.array(begins, *ends)).alias("c")).select("provider", "c.*")

    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    calendar = txns.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, reg.LABELS))).alias("provider")).select("provider", days, *[F.lit(0).alias(f"n{s}") for s in SPANS])
    daily = changes.union(calendar).groupBy("provider", "day").agg(*[F.sum(f"n{s}").alias(f"n{s}") for s in SPANS])
    so_far = Window.partitionBy("provider").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = [F.sum(f"n{s}").over(so_far).alias(f"active_{s}_day" + "s" * (s > 1)) for s in SPANS]
    return daily.select("provider", "day", *counts).where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _second_of_day(ts: str) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def busiest_24_hours(txns: DataFrame) -> DataFrame:
    """The most that each phone number sent within any 24 hours, when these began, and in how many transactions.

    ``txns`` are canonical transactions with a valid time; rows that are equal in every column count once.
    A window begins with a transaction and ends just before the same second of the next day. So each
    day's windows need that day and the next one only, and a number's days are handled apart: a number
    with a third of all rows spreads over many tasks, each with at most one row for a second. Running
    totals give each window as what was sent until its end less what was sent before it, so the work
    doesn't depend on how many transactions a window holds.
    """
    sent = txns.where((F.col("amount") > 0) & phone_number("sender").isNotNull()).distinct()
    seconds = sent.groupBy(phone_number("sender").alias("phone_number"), "ts").agg(F.sum("amount").alias("amount"), F.count("*").alias("n"))
    day, second = F.to_date("ts"), _second_of_day("ts")
    places = F.array(F.struct(day.alias("day"), second.alias("second")), F.struct(F.date_sub(day, 1).alias("day"), (second + DAY_SECONDS).alias("second")))
    placed = seconds.select("phone_number", "ts", "amount", "n", F.explode(places).alias("place")).select("phone_number", "place.*", "ts", "amount", "n")
    # Each window's end is a row of its own that adds nothing and follows what was sent in its last second.
    in_order = Window.partitionBy("phone_number", "day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    before = placed.withColumns({f"{c}_before": F.sum(c).over(in_order) - F.col(c) for c in ("amount", "n")})
    start = F.struct("second", F.lit(False).alias("ends"), "amount", "n")
    end = F.struct((F.col("second") + DAY_SECONDS - 1).alias("second"), F.lit(True).alias("ends"), F.lit(0).cast(before.schema["amount"].dataType).alias("amount"), F.lit(0).cast("long").alias("n"))
    events = before.select("phone_number", "day", "ts", "amount_before", "n_before", F.explode(F.when(F.col("second") < DAY_SECONDS, F.array(start, end)).otherwise(F.array(start))).alias("event"))
    so_far = Window.partitionBy("phone_number", "day").orderBy("second", "ends").rowsBetween(Window.unboundedPreceding, 0)
    totals = events.select("phone_number", "day", "ts", "amount_before", "n_before", "event.*").withColumns({c: F.sum(c).over(so_far) for c in ("amount", "n")}).where("ends")
    windows = totals.select("phone_number", "ts", (F.col("amount") - F.col("amount_before")).alias("amount"), (F.col("n") - F.col("n_before")).alias("n"))
    # The smallest negative amount is the largest amount, and the earliest window comes first among equal ones.
    best = windows.groupBy("phone_number").agg(F.min(F.struct((-F.col("amount")).alias("less"), "ts", "n")).alias("best"))
    return best.select("phone_number", F.col("best.ts").alias("window_start"), F.col("best.n").alias("transactions"), (-F.col("best.less")).cast("decimal(30,2)").alias("peak_amount"))
