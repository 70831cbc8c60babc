"""Straightforward sequential replay of staff requests, the reference the batch engine is tested against."""

from __future__ import annotations

STAFF_COLUMNS = (
    "username",
    "firstname",
    "othernames",
    "surname",
    "sex",
    "phone",
    "email",
    "level",
    "status",
    "organization",
)
REQUIRED = ("username", "firstname", "surname", "phone")


def replay(staffs: list[dict], logins: list[tuple], requests: list[dict]):
    """Apply requests one at a time; returns (staff rows, login rows, {request_id: outcome kind})."""
    table = {r["username"]: dict(r) for r in staffs}
    order = sorted(table)
    new_logins = list(logins)
    outcome = {}
    for q in sorted(requests, key=lambda q: (q["submitted_at"], q["request_id"])):
        rid = q["request_id"]
        if q["action"] == "register":
            if any(q[c] is None or q[c] == "" for c in REQUIRED):
                outcome[rid] = "missing"
            elif q["username"] in table:
                outcome[rid] = "taken"
            else:
                row = {c: q[c] for c in STAFF_COLUMNS}
                row["status"] = "Unblocked"
                table[q["username"]] = row
                new_logins.append((q["username"], q["password"]))
                outcome[rid] = "accepted"
        elif q["action"] == "edit":
            old, new = q["old_username"], q["username"]
            if old is None or old not in table:
                outcome[rid] = "unknown"
            elif new != old and new in table:
                outcome[rid] = "taken"
            else:
                del table[old]
                key = new if new is not None else ("\0null", rid)
                table[key] = {c: q[c] for c in STAFF_COLUMNS}
                outcome[rid] = "applied"
        else:
            outcome[rid] = "action"
    del order
    return list(table.values()), new_logins, outcome
