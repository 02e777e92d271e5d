"""Login alerts and order matching against small step-by-step models.

The models walk each key's events one at a time, the way the rules are
stated; the Spark operators must agree with them, including when a key's
events are cut into many small time slices.
"""

from __future__ import annotations

import heapq
import random
from itertools import groupby

import pytest

from eventide.plans.logins import bursts_of, runs_of
from eventide.plans.orders import outcomes_of

T0 = 1558430842


# ------------------------------------------------------------------ models


def _per_key(events):
    events = sorted(set(events), key=lambda e: (e[0], e[3], e[1]))
    for key, group in groupby(events, key=lambda e: e[0]):
        yield key, list(group)


def bursts_model(events, gap, min_count, failure="fail"):
    out = []
    for user, evs in _per_key(events):
        buf, deadlines = [], []

        def fire(limit):
            nonlocal buf
            while deadlines and deadlines[0] < limit:
                heapq.heappop(deadlines)
                if len(buf) >= min_count:
                    out.append((user, buf[0], buf[-1], len(buf)))
                buf = []

        for _, _, etype, t in evs:
            fire(t)
            if etype == failure:
                buf.append(t)
                heapq.heappush(deadlines, t + gap)
            else:
                buf = []
        fire(float("inf"))
    return sorted(out)


def runs_model(events, length, within, failure="fail"):
    out = []
    for user, evs in _per_key(events):
        for i in range(length - 1, len(evs)):
            run = evs[i - length + 1 : i + 1]
            if all(e[2] == failure for e in run) and run[-1][3] < run[0][3] + within:
                out.append((user, run[0][3], run[-1][3], run[0][1], run[-1][1]))
    return sorted(out)


def orders_model(events, within, strict=True):
    out = []
    for order, evs in _per_key(events):
        for i, (_, eid, etype, t) in enumerate(evs):
            if etype != "create":
                continue
            rest = evs[i + 1 :]
            if strict:
                nxt = rest[0] if rest else None
                if nxt is None or nxt[3] - t >= within:
                    out.append((order, eid, t, t + within, "timeout"))
                elif nxt[2] == "pay":
                    out.append((order, eid, t, nxt[3], "paid"))
                else:
                    out.append((order, eid, t, nxt[3], "interrupted"))
            else:
                pays = [e[3] for e in rest if e[2] == "pay" and e[3] - t < within]
                out.append((order, eid, t, min(pays), "paid") if pays else (order, eid, t, t + within, "timeout"))
    return sorted(out)


# ----------------------------------------------------------------- helpers


def _frame(spark, events, key="user_id"):
    return spark.createDataFrame(
        [(k, i, ty, t) for k, i, ty, t in events], f"{key} bigint, event_id bigint, event_type string, sec bigint"
    )


def _secs(ts):
    return int(ts.timestamp())


def _bursts(spark, events, gap, min_count=2, slice_seconds=None):
    rows = bursts_of(_frame(spark, events), gap, min_count, slice_seconds=slice_seconds).collect()
    return sorted((r.user_id, _secs(r.first_ts), _secs(r.last_ts), r.failures) for r in rows)


def _runs(spark, events, length, within, slice_seconds=None):
    rows = runs_of(_frame(spark, events), length, within, slice_seconds=slice_seconds).collect()
    return sorted((r.user_id, _secs(r.first_ts), _secs(r.last_ts), r.first_event_id, r.last_event_id) for r in rows)


def _orders(spark, events, within, strict, slice_seconds=None):
    rows = outcomes_of(_frame(spark, events, "order_id"), within, strict, slice_seconds=slice_seconds).collect()
    return sorted((r.order_id, r.create_event_id, _secs(r.created_ts), _secs(r.resolved_ts), r.status) for r in rows)


# ----------------------------------------------------------------- fixtures

LOGINS = [(1, 1, "fail", T0), (1, 2, "fail", T0 + 1), (1, 3, "fail", T0 + 2), (2, 4, "success", T0 + 3)]


def test_login_sample(spark):
    assert _bursts(spark, LOGINS, 2) == [(1, T0, T0 + 2, 3)]
    assert _runs(spark, LOGINS, 2, 2) == [(1, T0, T0 + 1, 1, 2), (1, T0 + 1, T0 + 2, 2, 3)]


def _boundaries():
    """One user per boundary case, times as offsets from T0."""
    cases = {
        1: [("fail", 0), ("fail", 2)],
        2: [("fail", 0), ("success", 1), ("fail", 1)],
        3: [("fail", 0), ("fail", 1), ("success", 2)],
        4: [("fail", 0), ("fail", 1), ("success", 3)],
        5: [("fail", 0), ("fail", 2), ("fail", 3), ("fail", 5)],
        6: [("fail", 0), ("fail", 0)],
        7: [("fail", 0), ("fail", 100)],
    }
    events, seq = [], 0
    for user, evs in cases.items():
        for etype, off in evs:
            seq += 1
            events.append((user, seq, etype, T0 + off))
    return events


def test_login_boundaries(spark):
    events = _boundaries()
    bursts = {(u, f - T0, l - T0, n) for u, f, l, n in _bursts(spark, events, 2)}
    assert bursts == {(1, 0, 2, 2), (4, 0, 1, 2), (5, 0, 2, 2), (6, 0, 0, 2)}
    pairs = {(u, f - T0, l - T0) for u, f, l, _, _ in _runs(spark, events, 2, 2)}
    assert pairs == {(3, 0, 1), (4, 0, 1), (5, 2, 3), (6, 0, 0)}


def test_order_boundaries(spark):
    cases = {
        1: [("create", 0), ("pay", 899)],
        2: [("create", 0), ("pay", 900)],
        3: [("create", 0)],
        4: [("pay", 0)],
        5: [("create", 0), ("other", 5), ("pay", 10)],
        6: [("create", 0), ("other", 900)],
        7: [("create", 0), ("create", 5), ("pay", 10)],
        8: [("create", 0), ("pay", 5), ("pay", 6)],
    }
    events, seq = [], 0
    for order, evs in cases.items():
        for etype, off in evs:
            seq += 1
            events.append((order, seq, etype, T0 + off))
    strict = [(o, s) for o, _, _, _, s in _orders(spark, events, 900, True)]
    assert strict == [
        (1, "paid"), (2, "timeout"), (3, "timeout"), (5, "interrupted"), (6, "timeout"),
        (7, "interrupted"), (7, "paid"), (8, "paid"),
    ]
    relaxed = [(o, s) for o, _, _, _, s in _orders(spark, events, 900, False)]
    assert relaxed == [
        (1, "paid"), (2, "timeout"), (3, "timeout"), (5, "paid"), (6, "timeout"), (7, "paid"), (7, "paid"), (8, "paid"),
    ]


def test_redelivered_copies_count_once(spark):
    events = LOGINS + [LOGINS[1]]
    assert _bursts(spark, events, 2) == [(1, T0, T0 + 2, 3)]


# ------------------------------------------------------- randomised models


def _random_events(rng, keys, n, span, kinds, weights):
    events = []
    for i in range(n):
        events.append((rng.randint(1, keys), i + 1, rng.choices(kinds, weights)[0], T0 + rng.randint(0, span)))
    return events


@pytest.mark.parametrize("seed", range(4))
def test_login_rules_match_models_across_slices(spark, seed):
    rng = random.Random(seed)
    events = _random_events(rng, 4, 300, 600, ["fail", "success", None, "FAIL"], [6, 2, 1, 1])
    gap = rng.choice([2, 3, 5])
    slice_s = rng.choice([2 * gap, 3 * gap + 1, 50])
    model_events = [(u, i, t if t else None, s) for u, i, t, s in events]
    assert _bursts(spark, events, gap, 2, slice_s) == bursts_model(model_events, gap, 2)
    assert _bursts(spark, events, gap, 3) == bursts_model(model_events, gap, 3)
    for length in (2, 3):
        assert _runs(spark, events, length, gap, max(gap, slice_s)) == runs_model(model_events, length, gap)


@pytest.mark.parametrize("seed", range(3))
def test_order_rules_match_models_across_slices(spark, seed):
    rng = random.Random(100 + seed)
    events = _random_events(rng, 6, 300, 3000, ["create", "pay", "other", None], [4, 4, 1, 1])
    within = rng.choice([60, 100])
    slice_s = rng.choice([within, 2 * within + 7])
    for strict in (True, False):
        assert _orders(spark, events, within, strict, slice_s) == orders_model(events, within, strict)
