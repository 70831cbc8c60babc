"""Versioned staff and login tables, updated by restartable request batches.

A batch reads the latest published version (or the base tables before the
first batch), applies the requests that no published version has applied yet,
writes the new staff table, login table and request outcomes into a new
version folder, and then publishes that version by appending one line to the
publication log. A batch never writes over the tables it reads. A batch
stopped before publishing leaves nothing visible; running it again, or twice,
gives the same tables, because applied requests are recorded with the version.
Of two batches that start from the same version, the one published first counts,
and the next batch applies the other's requests.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STAFF_COLUMNS
from ..storage import accepted_versions, publish, save
from .staff_requests import apply_staff_requests

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StaffVersion:
    staffs: str
    logins: str
    outcomes: str | None


def current_version(spark: SparkSession, store: str, base_staffs: str, base_logins: str) -> StaffVersion:
    """The latest published version, or the base tables before the first batch."""
    published = accepted_versions(spark, store)
    if not published:
        return StaffVersion(base_staffs, base_logins, None)
    folder = published[-1]
    return StaffVersion(f"{folder}/staffs", f"{folder}/staff_logins", f"{folder}/outcomes")


def run_staff_batch(
    spark: SparkSession,
    store: str,
    base_staffs: DataFrame,
    base_logins: DataFrame,
    requests: DataFrame,
    actions: Iterable[str] | None = None,
    base_paths: tuple[str, str] = ("", ""),
) -> StaffVersion:
    """Apply pending requests (optionally only some actions) and publish the new version."""
    published = accepted_versions(spark, store)
    if published:
        cur = current_version(spark, store, *base_paths)
        staffs = spark.read.parquet(cur.staffs).select(*STAFF_COLUMNS)
        logins = spark.read.parquet(cur.logins).select("username", "password")
        done = spark.read.parquet(f"{published[-1]}/done")
    else:
        cur = StaffVersion(*base_paths, None)
        staffs, logins = base_staffs, base_logins
        done = None
    pending = requests
    if actions is not None:
        pending = pending.where(F.col("action").isin(*list(actions)))
    if done is not None:
        pending = pending.join(done, "request_id", "left_anti")
    # The choice of requests is fixed by their ids, so that no copy of a password stays behind.
    chosen = pending.select("request_id").checkpoint(eager=True)
    pending = requests.join(chosen, "request_id", "left_semi")
    if chosen.isEmpty():
        log.info("no pending staff requests")
        return cur
    batch = apply_staff_requests(staffs, logins, pending)
    folder = f"{store.rstrip('/')}/v-{uuid.uuid4().hex}"
    save(batch.staffs.write, f"{folder}/staffs")
    save(batch.logins.write, f"{folder}/staff_logins")
    save(batch.outcomes.write, f"{folder}/outcomes")
    save((chosen if done is None else chosen.union(done)).write, f"{folder}/done")
    summary = spark.read.parquet(f"{folder}/outcomes").groupBy("outcome").count().collect()
    for row in summary:
        log.info("staff requests %s: %d", row["outcome"], row["count"])
    publish(spark, store, folder, published[-1] if published else None)
    if folder not in accepted_versions(spark, store):
        log.warning("another batch was published meanwhile; these requests are applied by the next one")
    return StaffVersion(f"{folder}/staffs", f"{folder}/staff_logins", f"{folder}/outcomes")
