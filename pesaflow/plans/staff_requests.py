"""Batch application of staff form submissions to the staff and login tables.

Requests take effect one at a time in (submitted_at, request_id) order:

* ``register`` adds a staff row with status ``Unblocked`` and a login, if
  username, first name, surname and phone are non-empty and no staff row holds
  the username at that moment; otherwise it is rejected.
* ``edit`` replaces all ten columns of the row holding ``old_username`` at that
  moment, the username included. An unknown ``old_username`` is ignored; a new
  username held by another row is rejected. Edits never touch logins.

The result must equal that sequential replay, but it is computed set-at-a-time:

1. Every request becomes events on the usernames it touches (a rename touches
   two). Whether a username is occupied before an event is decided by the last
   earlier "setter" on it: a valid registration (occupied), a rename into it
   (occupied) or an applied rename out of it (free); with none, by the
   original table.
2. Only renames couple two usernames. Each rename's outcome depends on the
   state of both its usernames, which depends on the previous rename on each.
   Renames are resolved in rounds along those chains; a round is a few
   distributed joins, and the number of rounds is the longest chain.
3. With every rename decided, each username's history splits into segments
   between applied renames. Per segment, the first valid registration is
   accepted if the segment starts free; edits apply once the row exists; the
   final row is the last write. These are per-key aggregates.

Per-key running counts use a skew-safe scan, so a username that carries a
large share of all requests is still spread over many tasks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..frames import literal_frame
from ..operators.ordering import running_counts_by_key
from ..schemas import STAFF_COLUMNS

log = logging.getLogger(__name__)

# Request outcomes.
ACCEPTED = "accepted"
APPLIED = "applied"
REJECTED_MISSING_FIELDS = "rejected: missing required field"
REJECTED_TAKEN = "rejected: username taken"
IGNORED_UNKNOWN = "ignored: unknown old username"
IGNORED_ACTION = "ignored: unknown action"

REQUIRED_FOR_REGISTRATION = ("username", "firstname", "surname", "phone")
_NULL_USERNAME = "\u0000pesaflow-null-username:"
_ORDER = ("submitted_at", "request_id")


@dataclass(frozen=True)
class StaffBatch:
    """The new staff and login snapshots, one outcome per request, and what happened to each username.

    ``changes`` has a row for each ``username`` and request that took effect on it: it
    ``starts`` a new row, or only ends the one before, whose user got another name.
    """

    staffs: DataFrame
    logins: DataFrame
    outcomes: DataFrame
    changes: DataFrame


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def _before(a_t: Column, a_id: Column, b_t: Column, b_id: Column) -> Column:
    """(a_t, a_id) sorts before (b_t, b_id)."""
    return (a_t < b_t) | ((a_t == b_t) & (a_id < b_id))


def _events(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-username events, and outcomes decided without looking at state."""
    action = F.col("action")
    new_key = F.coalesce(F.col("username"), F.concat(F.lit(_NULL_USERNAME), F.col("request_id").cast("string")))
    valid = F.lit(True)
    for c in REQUIRED_FOR_REGISTRATION:
        valid = valid & _present(c)
    base = requests.select(
        "request_id",
        "submitted_at",
        F.when(action == "register", F.when(valid, F.lit("REG")).otherwise(F.lit("BAD_REG")))
        .when(action == "edit", F.when(F.col("old_username").isNull(), F.lit("NO_OLD"))
              .when(new_key == F.col("old_username"), F.lit("SELF"))
              .otherwise(F.lit("RENAME")))
        .otherwise(F.lit("UNKNOWN"))
        .alias("kind"),
        F.col("old_username"),
        new_key.alias("new_key"),
    )
    decided = base.where(F.col("kind").isin("BAD_REG", "NO_OLD", "UNKNOWN")).select(
        "request_id",
        F.when(F.col("kind") == "BAD_REG", F.lit(REJECTED_MISSING_FIELDS))
        .when(F.col("kind") == "NO_OLD", F.lit(IGNORED_UNKNOWN))
        .otherwise(F.lit(IGNORED_ACTION))
        .alias("outcome"),
    )
    regs = base.where(F.col("kind") == "REG").select(
        F.col("new_key").alias("key"), "submitted_at", "request_id", F.lit("REG").alias("role")
    )
    selfs = base.where(F.col("kind") == "SELF").select(
        F.col("new_key").alias("key"), "submitted_at", "request_id", F.lit("SELF").alias("role")
    )
    outs = base.where(F.col("kind") == "RENAME").select(
        F.col("old_username").alias("key"), "submitted_at", "request_id", F.lit("OUT").alias("role")
    )
    ins = base.where(F.col("kind") == "RENAME").select(
        F.col("new_key").alias("key"), "submitted_at", "request_id", F.lit("IN").alias("role")
    )
    return regs.unionByName(selfs).unionByName(outs).unionByName(ins), decided


def _resolve_renames(events: DataFrame, initial: DataFrame) -> DataFrame:
    """Outcome of every rename: (request_id, applied, occ_old, occ_new)."""
    spark = events.sparkSession
    no_decisions = literal_frame(
        spark,
        [("request_id", "bigint"), ("applied", "boolean"), ("occ_old", "boolean"), ("occ_new", "boolean")],
        [],
    )
    is_rename = F.col("role").isin("OUT", "IN")
    rename_events = events.where(is_rename)
    if rename_events.isEmpty():
        return no_decisions
    # Only usernames that some rename touches need the scan.
    involved = events.join(rename_events.select("key").distinct(), "key", "left_semi")
    scanned = running_counts_by_key(
        involved,
        "key",
        list(_ORDER),
        {"regs_before": F.col("role") == "REG", "renames_before": is_rename},
    )
    ren = scanned.where(is_rename).select("key", "request_id", "role", "regs_before", "renames_before")
    prev = ren.select(
        "key",
        (F.col("renames_before") + 1).alias("renames_before"),
        F.col("request_id").alias("prev_id"),
        F.col("regs_before").alias("prev_regs"),
    )
    static = (
        ren.join(prev, ["key", "renames_before"], "left")
        .join(initial, "key", "left")
        .select(
            "key",
            "request_id",
            "role",
            "prev_id",
            (F.col("regs_before") > F.coalesce(F.col("prev_regs"), F.lit(0))).alias("has_reg"),
            F.coalesce(F.col("initial"), F.lit(False)).alias("initial"),
        )
        .checkpoint(eager=True)
    )
    # resolved: rename events already decided, with the state of their username after them.
    resolved = literal_frame(
        spark,
        [("key", "string"), ("request_id", "bigint"), ("role", "string"), ("occ_before", "boolean"),
         ("applied", "boolean"), ("occ_after", "boolean")],
        [],
    )
    pending = static
    remaining = pending.count()
    rounds = 0
    while remaining:
        rounds += 1
        known = resolved.select("key", F.col("request_id").alias("prev_id"), F.col("occ_after").alias("prev_after"))
        looked = pending.join(known, ["key", "prev_id"], "left").select(
            "key",
            "request_id",
            "role",
            (F.col("prev_id").isNull() | F.col("prev_after").isNotNull()).alias("ready"),
            (
                F.col("has_reg")
                | F.when(F.col("prev_id").isNull(), F.col("initial")).otherwise(F.coalesce(F.col("prev_after"), F.lit(False)))
            ).alias("occ_before"),
        )
        decided = (
            looked.groupBy("request_id")
            .agg(
                F.min(F.col("ready").cast("int")).alias("ready"),
                F.max(F.when(F.col("role") == "OUT", F.col("occ_before"))).alias("occ_old"),
                F.max(F.when(F.col("role") == "IN", F.col("occ_before"))).alias("occ_new"),
            )
            .where(F.col("ready") == 1)
            .select("request_id", (F.col("occ_old") & ~F.col("occ_new")).alias("applied"))
        )
        newly = looked.join(decided, "request_id").select(
            "key",
            "request_id",
            "role",
            "occ_before",
            "applied",
            F.when(F.col("applied"), F.col("role") == "IN").otherwise(F.col("occ_before")).alias("occ_after"),
        )
        resolved = resolved.unionByName(newly).checkpoint(eager=True)
        pending = pending.join(resolved.select("key", "request_id"), ["key", "request_id"], "left_anti").checkpoint(eager=True)
        left = pending.count()
        if left == remaining:
            raise RuntimeError("rename resolution made no progress")
        remaining = left
    log.info("staff renames resolved in %d rounds", rounds)
    return resolved.groupBy("request_id").agg(
        F.max(F.col("applied")).alias("applied"),
        F.max(F.when(F.col("role") == "OUT", F.col("occ_before"))).alias("occ_old"),
        F.max(F.when(F.col("role") == "IN", F.col("occ_before"))).alias("occ_new"),
    )


def apply_staff_requests(staffs: DataFrame, logins: DataFrame, requests: DataFrame) -> StaffBatch:
    """Apply ``requests`` to ``staffs`` and ``logins`` with one-at-a-time semantics."""
    events, decided_early = _events(requests)
    initial = staffs.select(F.col("username").alias("key"), F.lit(True).alias("initial"))
    renames = _resolve_renames(events, initial)

    applied_renames = renames.select("request_id", "applied")
    ev = events.join(applied_renames, "request_id", "left").withColumn(
        "setter_applied", F.col("role").isin("OUT", "IN") & F.coalesce(F.col("applied"), F.lit(False))
    )
    # Usernames without an applied rename form one segment; only the others need the scan.
    moved = ev.where(F.col("setter_applied")).select("key").distinct()
    if moved.isEmpty():
        segs = ev.withColumn("seg", F.lit(0).cast("bigint"))
    else:
        scanned = running_counts_by_key(
            ev.join(moved, "key", "left_semi"), "key", list(_ORDER), {"seg": F.col("setter_applied")}
        )
        still = ev.join(moved, "key", "left_anti").withColumn("seg", F.lit(0).cast("bigint"))
        segs = scanned.unionByName(still)
    segs = segs.checkpoint(eager=True)

    # State at the start of each segment: the original table for segment 0, else the rename opening it.
    openers = segs.where(F.col("setter_applied")).select(
        "key", (F.col("seg") + 1).alias("seg"), (F.col("role") == "IN").alias("start_occ")
    )
    firsts = segs.where(F.col("role") == "REG").groupBy("key", "seg").agg(
        F.min(F.struct(*_ORDER)).alias("first_reg")
    )
    seg_keys = segs.select("key", "seg").unionByName(openers.select("key", "seg")).distinct()
    segments = (
        seg_keys.join(openers, ["key", "seg"], "left")
        .join(initial, "key", "left")
        .join(firsts, ["key", "seg"], "left")
        .select(
            "key",
            "seg",
            F.when(F.col("seg") == 0, F.coalesce(F.col("initial"), F.lit(False))).otherwise(F.col("start_occ")).alias("start_occ"),
            "first_reg",
        )
    )
    per_event = segs.join(segments, ["key", "seg"])
    first_t, first_id = F.col("first_reg.submitted_at"), F.col("first_reg.request_id")
    reg_accepted = (~F.col("start_occ")) & (F.col("request_id") == first_id)
    exists_now = F.col("start_occ") | (
        F.col("first_reg").isNotNull() & _before(first_t, first_id, F.col("submitted_at"), F.col("request_id"))
    )
    per_event = per_event.withColumn(
        "writes",
        F.when(F.col("role") == "REG", reg_accepted)
        .when(F.col("role") == "SELF", exists_now)
        .when(F.col("role") == "IN", F.coalesce(F.col("applied"), F.lit(False)))
        .otherwise(F.lit(False)),
    ).checkpoint(eager=True)

    # Outcomes.
    reg_self = per_event.where(F.col("role").isin("REG", "SELF")).select(
        "request_id",
        F.when(F.col("role") == "REG", F.when(F.col("writes"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED_TAKEN)))
        .otherwise(F.when(F.col("writes"), F.lit(APPLIED)).otherwise(F.lit(IGNORED_UNKNOWN)))
        .alias("outcome"),
    )
    rename_outcomes = renames.select(
        "request_id",
        F.when(~F.col("occ_old"), F.lit(IGNORED_UNKNOWN))
        .when(F.col("occ_new"), F.lit(REJECTED_TAKEN))
        .otherwise(F.lit(APPLIED))
        .alias("outcome"),
    )
    outcomes = decided_early.unionByName(reg_self).unionByName(rename_outcomes)
    outcomes = requests.select("request_id", "submitted_at", "action", "old_username", "username").join(
        outcomes, "request_id"
    )

    # Final rows: a touched username is occupied at the end if its last segment starts
    # occupied or holds a valid registration (which is then accepted).
    end_state = (
        segments.groupBy("key")
        .agg(F.max(F.struct("seg", "start_occ", F.col("first_reg").isNotNull().alias("has_reg"))).alias("last"))
        .select("key", (F.col("last.start_occ") | F.col("last.has_reg")).alias("occupied"))
    )
    last_write = (
        per_event.where(F.col("writes"))
        .groupBy("key")
        .agg(F.max(F.struct(*_ORDER)).alias("w"))
        .select("key", F.col("w.request_id").alias("write_id"))
    )
    touched = end_state.join(last_write, "key", "left").where(F.col("occupied"))

    request_values = requests.select(
        F.col("request_id").alias("write_id"),
        F.col("action").alias("write_action"),
        *[F.col(c).alias(f"req_{c}") for c in STAFF_COLUMNS],
    )
    original = staffs.select(F.col("username").alias("key"), *[F.col(c).alias(f"old_{c}") for c in STAFF_COLUMNS])
    final_touched = touched.join(request_values, "write_id", "left").join(original, "key", "left")

    def value(c: str) -> Column:
        if c == "status":
            submitted = F.when(F.col("write_action") == "register", F.lit("Unblocked")).otherwise(F.col("req_status"))
        else:
            submitted = F.col(f"req_{c}")
        return F.when(F.col("write_id").isNull(), F.col(f"old_{c}")).otherwise(submitted).alias(c)

    new_rows = final_touched.select(*[value(c) for c in STAFF_COLUMNS])
    keys_touched = per_event.select(F.col("key").alias("username")).distinct()
    untouched = staffs.join(keys_touched, "username", "left_anti")
    new_staffs = untouched.select(*STAFF_COLUMNS).unionByName(new_rows)

    accepted_logins = (
        per_event.where((F.col("role") == "REG") & F.col("writes"))
        .select("request_id")
        .join(requests.select("request_id", "username", "password"), "request_id")
        .select("username", "password")
    )
    new_logins = logins.select("username", "password").unionByName(accepted_logins)
    changes = per_event.where(F.col("writes") | F.col("setter_applied")).select(F.col("key").alias("username"), "submitted_at", "request_id", F.col("writes").alias("starts"))
    return StaffBatch(new_staffs, new_logins, outcomes, changes)
