"""Money that may have come back to its sender through other phone numbers within 24 hours.

Every transaction may start a round trip, so all of them are followed at once. A state
says when money that a number sent at some time can first have reached another number.
Each round takes the states that became known or earlier in the last one, and looks
where the holders' later transactions lead within the 24 hours. It ends when nothing
is reached earlier than before, whatever the length of the ways.

Few transactions can be part of a round trip. Those whose sender never receives, or
whose recipient never sends, within 24 hours are left out first, and then those that
only led there. This keeps senders of very many transactions, which usually receive
nothing, out of the rounds. Rounds are written to the run's folder, so that a lost
executor costs one round at most.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .subscribers import phone_number
from .tracing import stored

log = logging.getLogger(__name__)

#: Leaving out moves goes on as long as it removes at least this share of them.
WORTHWHILE = 0.3


def _limit() -> Column:
    return F.expr("INTERVAL '24' HOUR")


def _days_of_use(moves: DataFrame) -> DataFrame:
    """When each number first and last sent and received on each day, and the nearest times on its days before and after."""
    sides = F.array(
        F.struct(F.col("sender").alias("number"), F.col("ts").alias("sent"), F.lit(None).cast("timestamp_ntz").alias("received")),
        F.struct(F.col("recipient").alias("number"), F.lit(None).cast("timestamp_ntz").alias("sent"), F.col("ts").alias("received")),
    )
    by_day = moves.select("day", F.explode(sides).alias("side")).select("day", "side.*").groupBy("number", "day")
    bounds = by_day.agg(*[f(kind).alias(f"{name}_{kind}") for kind in ("sent", "received") for name, f in (("first", F.min), ("last", F.max))])
    in_time = Window.partitionBy("number").orderBy("day")
    around = [c for kind in ("sent", "received") for c in (F.lag(f"last_{kind}").over(in_time).alias(f"before_{kind}"), F.lead(f"first_{kind}").over(in_time).alias(f"after_{kind}"))]
    return bounds.select("*", *around)


def _close(kind: str) -> Column:
    """Did the number send, or receive, at another time within 24 hours of ``ts``?"""
    same_day = (F.col(f"first_{kind}") < F.col("ts")) | (F.col(f"last_{kind}") > F.col("ts"))
    return same_day | (F.col(f"before_{kind}") >= F.col("ts") - _limit()) | (F.col(f"after_{kind}") <= F.col("ts") + _limit())


def _possible(moves: DataFrame, folder: str) -> DataFrame:
    """The moves without most of those that can't be part of a round trip."""
    left, step = moves.count(), 0
    while left:
        use = stored(_days_of_use(moves), f"{folder}/use/{step}")
        for end, kind in (("sender", "received"), ("recipient", "sent")):
            moves = moves.join(use.withColumnRenamed("number", end), [end, "day"]).where(_close(kind)).select("sender", "recipient", "ts", "day")
        moves = stored(moves, f"{folder}/possible/{step}")
        before, left, step = left, moves.count(), step + 1
        log.info("%d of %d transactions may be part of a round trip", left, before)
        if left > (1 - WORTHWHILE) * before:
            break
    return moves


def round_trips(txns: DataFrame, folder: str) -> DataFrame:
    """For each number and time at which it sent money that may have come back: when first, and from whom.

    ``txns`` are canonical transactions with a valid time; those without two different phone numbers or
    a positive amount move nothing. Each transaction of a way is later than the one before; the same
    second is too late. Of several numbers that return money at once, the smallest counts.
    """
    spark = txns.sparkSession
    moves = txns.where("amount > 0").select(phone_number("sender").alias("sender"), phone_number("recipient").alias("recipient"), "ts", "day")
    moves = _possible(stored(moves.where("sender != recipient").distinct(), f"{folder}/moves"), folder)

    states, step = f"{folder}/states", 0
    begun = moves.select(F.col("sender").alias("origin"), F.col("ts").alias("sent_at"), F.col("recipient").alias("number"), F.col("ts").alias("at"), F.col("sender").alias("via"))
    frontier = stored(begun, f"{states}/step=0")
    while not frontier.isEmpty():
        step += 1
        # By day, so that a busy number's transactions are spread and only those of two days are looked at.
        days = F.explode(F.sequence(F.to_date("at"), F.date_add(F.to_date("sent_at"), 1))).alias("day")
        held = frontier.select("origin", "sent_at", F.col("number").alias("sender"), "at", days)
        onward = held.join(moves, ["sender", "day"]).where((F.col("ts") > F.col("at")) & (F.col("ts") <= F.col("sent_at") + _limit()))
        arrivals = onward.groupBy("origin", "sent_at", F.col("recipient").alias("number")).agg(F.min(F.struct("ts", "sender")).alias("first"))
        known = spark.read.parquet(states).groupBy("origin", "sent_at", "number").agg(F.min("at").alias("known"))
        # Money that is back goes no further, but another number may have returned it in the same second.
        better = arrivals.join(known, ["origin", "sent_at", "number"], "left").where("known IS NULL OR first.ts < known OR number = origin")
        found = better.select("origin", "sent_at", "number", F.col("first.ts").alias("at"), F.col("first.sender").alias("via"))
        frontier = stored(found, f"{states}/step={step}").where("number != origin")
    back = spark.read.parquet(states).where("number = origin").groupBy(F.col("origin").alias("phone_number"), "sent_at").agg(F.min(F.struct("at", "via")).alias("first"))
    return back.select("phone_number", "sent_at", F.col("first.at").alias("returned_at"), F.col("first.via").alias("returned_from"))
