"""The audit trail of staff rows against a replay, request by request, in one run and in several."""

from __future__ import annotations

import random

import pytest

from pesaflow.plans.staff_history import continue_history, read_history
from pesaflow.plans.staff_requests import apply_staff_requests
from pesaflow.schemas import STAFF_COLUMNS, STAFF_HISTORY

from .conftest import at, staff_frames
from .replay import REQUIRED


def replay_history(staffs: list[tuple], requests: list[dict]) -> list[tuple]:
    """Versions in the history's column order, with the open ones last changed in place."""
    versions = [[None, *row, None, None, None] for row in staffs]
    held = {v[1]: v for v in versions}
    for q in sorted(requests, key=lambda q: (q["submitted_at"], q["request_id"])):
        name, old = q["username"], q["old_username"]
        values = [q[c] for c in STAFF_COLUMNS]
        if q["action"] == "register":
            if any(q[c] in (None, "") for c in REQUIRED) or name in held:
                continue
            values[STAFF_COLUMNS.index("status")], old = "Unblocked", None
        elif q["action"] != "edit" or old not in held or (name != old and name in held):
            continue
        else:
            held.pop(old)[-1] = q["submitted_at"]
        versions.append([q["request_id"], *values, old, q["submitted_at"], None])
        held[name if name is not None else (None, q["request_id"])] = versions[-1]
    return sorted(map(tuple, versions), key=repr)


def made_up(seed: int, n: int) -> tuple[list[tuple], list[dict]]:
    """Staff rows and requests that the test makes up, with many renames among few names."""
    rng = random.Random(seed)
    names = [f"user{i}" for i in range(7)]
    staffs = [(name, "First", None, "Last", "Male", "712000001", None, "Developer", "Unblocked", "BOT") for name in names[:4]]
    requests = []
    for i in range(n):
        person = dict(zip(STAFF_COLUMNS, (rng.choice([*names, names[0], None]), rng.choice(["Ann", "Ben", ""]), None, "Last", None, "7", None, "L", None, "TRA"), strict=True))
        edit = rng.random() < 0.6
        requests.append({"request_id": i, "submitted_at": at(1 + i // 12, i % 12 // 2), "action": "edit" if edit else "register", "old_username": rng.choice(names) if edit else None, **person, "password": None})
    return staffs, requests


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_the_replay(spark, scratch, seed):
    staffs, requests = made_up(seed, 36)
    expected = replay_history(staffs, requests)
    order = ["request_id", "submitted_at", "action", "old_username", *STAFF_COLUMNS, "password"]
    rows = [tuple(q[c] for c in order) for q in requests]
    base, logins, every = staff_frames(spark, staffs, [], rows)
    # In two runs, the second of which sees the first one's requests again.
    for step, part in enumerate((every.where("request_id < 20"), every)):
        assert continue_history(spark, scratch, base, part) is not None
        if step == 0:
            assert sorted(map(tuple, read_history(spark, scratch).collect()), key=repr) == replay_history(staffs, requests[:20])
    assert continue_history(spark, scratch, base, every) is None
    history = read_history(spark, scratch)
    assert history.columns == STAFF_HISTORY.names
    assert sorted(map(tuple, history.collect()), key=repr) == expected
    final = apply_staff_requests(base, logins, every).staffs
    assert sorted(map(tuple, history.where("valid_to IS NULL").select(*STAFF_COLUMNS).collect()), key=repr) == sorted(map(tuple, final.collect()), key=repr)
