"""Following money through transactions in the order of time.

A transaction passes money on if its sender had been reached before. Each round takes
the numbers whose time became known or earlier in the last one, and looks where their
later transactions lead. A number's earliest time is final once no round improves
it, and the way is read off these times afterwards. Rounds stay distributed and are
written to the run's folder, so that a lost executor costs one round at most.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..frames import literal_frame
from .subscribers import phone_number

log = logging.getLogger(__name__)


def stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def earliest_times(moves: DataFrame, start: str, folder: str) -> DataFrame:
    """``number`` and the earliest time ``at`` that it is reached; NULL for the start, which is reached from the outset.

    ``moves`` has ``sender``, ``recipient`` and ``ts``.
    """
    spark = moves.sparkSession
    reached = f"{folder}/reached"
    frontier = literal_frame(spark, [("number", "string"), ("at", "timestamp_ntz")], [(start, None)])
    frontier.write.parquet(f"{reached}/step=0")
    step = 0
    while True:
        step += 1
        later = F.col("at").isNull() | (F.col("ts") > F.col("at"))
        arrivals = moves.join(frontier, moves["sender"] == frontier["number"]).where(later).groupBy("recipient").agg(F.min("ts").alias("ts"))
        # A number's rows from earlier rounds have falling times; the last one counts.
        known = spark.read.parquet(reached).where(F.col("number") != start).groupBy("number").agg(F.min("at").alias("at"))
        better = arrivals.where(F.col("recipient") != start).join(known, arrivals["recipient"] == known["number"], "left").where("at IS NULL OR ts < at")
        frontier = stored(better.select(F.col("recipient").alias("number"), F.col("ts").alias("at")), f"{reached}/step={step}")
        if frontier.isEmpty():
            log.info("money traced in %d rounds", step)
            return spark.read.parquet(reached).groupBy("number").agg(F.min("at").alias("at"))


def _hops(ways: DataFrame, start: str, folder: str) -> DataFrame:
    """Add ``hops``, the number of steps that lead from the start; each round doubles the steps that are known."""
    jumps = stored(ways.select("phone_number", F.col("from_number").alias("up"), F.lit(1).alias("hops")), f"{folder}/hops/0")
    step = 0
    while not jumps.where(F.col("up") != start).isEmpty():
        step += 1
        above = jumps.select(F.col("phone_number").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"))
        jumps = stored(jumps.join(above, "up", "left").select("phone_number", F.coalesce("next", "up").alias("up"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")), f"{folder}/hops/{step}")
    return ways.join(jumps.select("phone_number", "hops"), "phone_number")


def trace_money(txns: DataFrame, start: str, folder: str) -> DataFrame:
    """Each phone number that money from ``start`` could have reached: when first, from whom, and after how many hops.

    ``txns`` are canonical transactions; those without two different phone numbers or a
    positive amount move nothing. A transaction in the second in which its sender is
    reached comes too late. Of several senders at once, the smallest number counts.
    """
    moves = txns.where("amount > 0").select(phone_number("sender").alias("sender"), phone_number("recipient").alias("recipient"), "ts")
    moves = stored(moves.where("sender != recipient").distinct(), f"{folder}/moves")
    times = stored(earliest_times(moves, start, folder), f"{folder}/times")
    arrived = times.where(F.col("number") != start).select(F.col("number").alias("recipient"), F.col("at").alias("ts"))
    senders = times.select(F.col("number").alias("sender"), F.col("at").alias("since"))
    last = moves.join(arrived, ["recipient", "ts"]).join(senders, "sender").where("since IS NULL OR ts > since")
    ways = last.groupBy(F.col("recipient").alias("phone_number")).agg(F.min("ts").alias("reached_at"), F.min("sender").alias("from_number"))
    return _hops(stored(ways, f"{folder}/ways"), start, folder)
