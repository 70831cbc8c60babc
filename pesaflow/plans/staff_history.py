"""The audit trail of the staff table: every version of every row, and from when to when it held.

Each run starts from the versions that the last one left open, applies the requests
that no run has taken, and adds the versions that ended. A version ends with the next
request that takes effect on its username: an edit, which starts the next version,
under another username if it renames the user. Runs are published as a whole, so a
stopped one leaves no trace and its requests are taken by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..frames import literal_frame
from ..operators.ordering import running_counts_by_key
from ..schemas import STAFF_COLUMNS, STAFF_HISTORY
from ..storage import accepted_versions, publish, read_runs, save_run
from .staff_requests import apply_staff_requests

TAKEN = StructType([f for f in STAFF_HISTORY.fields if f.name == "request_id"])


def first_versions(staffs: DataFrame) -> DataFrame:
    """Staff rows as versions that no known request made."""
    return staffs.select(*[F.col(f.name) if f.name in STAFF_COLUMNS else F.lit(None).cast(f.dataType).alias(f.name) for f in STAFF_HISTORY.fields])


def versions_after(opened: DataFrame, requests: DataFrame) -> DataFrame:
    """The open versions and those that the requests make, each with the time at which it ended, if it did."""
    logins = literal_frame(requests.sparkSession, [("username", "string"), ("password", "string")], [])
    changes = apply_staff_requests(opened.select(*STAFF_COLUMNS), logins, requests).changes
    numbered = running_counts_by_key(changes, "username", ["submitted_at", "request_id"], {"earlier": F.lit(True)})
    following = numbered.select(F.col("username").alias("held"), F.col("earlier").alias("turn"), F.col("submitted_at").alias("ended"))

    started = numbered.where("starts").select("request_id", F.col("username").alias("held"), (F.col("earlier") + 1).alias("turn"))
    registered = F.col("action") == "register"
    values = requests.select(
        "request_id",
        *[F.when(registered, F.lit("Unblocked")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in STAFF_COLUMNS],
        F.when(~registered, F.col("old_username")).alias("previous_username"),
        F.col("submitted_at").alias("valid_from"),
    )
    made = values.join(started, "request_id")
    before = opened.withColumns({"held": F.col("username"), "turn": F.lit(0).cast("bigint")}).select(*made.columns)
    ended = before.unionByName(made).join(following, ["held", "turn"], "left").withColumnRenamed("ended", "valid_to")
    return ended.select(*STAFF_HISTORY.names)


def continue_history(spark: SparkSession, store: str, staffs: DataFrame, requests: DataFrame) -> str | None:
    """Take the requests that no earlier run has; ``staffs`` is where the first run starts. Returns the run, if there was one."""
    runs = accepted_versions(spark, store)
    opened = read_runs(spark, store, "open", runs[-1:], STAFF_HISTORY) if runs else first_versions(staffs)
    new = requests.select("request_id").join(read_runs(spark, store, "taken", runs, TAKEN), "request_id", "left_anti")
    run = uuid.uuid4().hex
    # Stored first: which requests are new must not change while the run works.
    save_run(new, store, "taken", run)
    new = read_runs(spark, store, "taken", [run], TAKEN)
    if runs and new.isEmpty():
        return None
    save_run(versions_after(opened, requests.join(new, "request_id", "left_semi")), store, "versions", run)
    versions = read_runs(spark, store, "versions", [run], STAFF_HISTORY)
    save_run(versions.where("valid_to IS NULL"), store, "open", run)
    save_run(versions.where("valid_to IS NOT NULL"), store, "ended", run)
    publish(spark, store, run, runs[-1] if runs else None)
    return run


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Every version that the published runs know."""
    runs = accepted_versions(spark, store)
    return read_runs(spark, store, "ended", runs, STAFF_HISTORY).union(read_runs(spark, store, "open", runs[-1:], STAFF_HISTORY))
