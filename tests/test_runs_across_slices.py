"""Jobs that follow a user over any length of time, against step-by-step models.

The events are made up, with one very busy user, and the slices are so short
that runs cross many of them.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.plans import logins, shoppers

EVENTS = "event_id bigint, user_id bigint, ip string, event_type string, sec bigint"
ACTIONS = "line_id bigint, user_id bigint, item_id bigint, behavior string, sec bigint"


@pytest.fixture(scope="module")
def logins_made_up() -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for k in range(1500):
        user = 1 if k % 3 == 0 else rng.randint(2, 30)
        rows.append((k, user, rng.choice(["a", "b", "c", None]), rng.choice(["fail", "fail", "fail", "success", "FAIL", None]), rng.randint(0, 600)))
    # A long run of failures, one a second, that ends in a success.
    rows += [(5000 + k, 99, "z", "fail", 100 + k) for k in range(300)] + [(6000, 99, None, "success", 400)]
    return rows


@pytest.mark.parametrize("slice_seconds", [3, 50, 100_000])
def test_break_ins(spark, logins_made_up, slice_seconds):
    expected, runs = set(), defaultdict(list)
    for event_id, user, ip, kind, sec in sorted(logins_made_up, key=lambda r: (r[4], r[0])):
        run = runs[user]
        if run and sec - run[-1] >= 2:
            run.clear()
        if kind == "fail":
            run.append(sec)
            continue
        if kind == "success" and len(run) >= 2:
            expected.add((event_id, user, ip, run[0], sec, len(run)))
        run.clear()
    table = spark.createDataFrame(logins_made_up + logins_made_up[::7], EVENTS).repartition(5)
    found = logins.break_ins_of(table, slice_seconds=slice_seconds)
    found = found.select("event_id", "user_id", "ip", F.unix_seconds("first_failed_ts"), F.unix_seconds("success_ts"), "failures").collect()
    assert (6000, 99, None, 100, 400, 300) in expected
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("within, min_users", [(40, 3), (7, 2), (5000, 12)])
def test_blocklist(spark, logins_made_up, within, min_users):
    failures = defaultdict(list)
    for _, user, ip, kind, sec in logins_made_up:
        if ip and kind == "fail":
            failures[ip].append((sec, user))
    expected = set()
    for ip, some in failures.items():
        blocked = [t for t, _ in some if len({u for s, u in some if t - within < s <= t}) >= min_users]
        if blocked:
            entered = {u for _, u, i, kind, _ in logins_made_up if i == ip and kind == "success"}
            expected.add((ip, min(blocked), len({u for _, u in some}), len(entered)))
    found = logins.blocklist_of(spark.createDataFrame(logins_made_up, EVENTS), within, min_users)
    assert {tuple(r) for r in found.select("ip", F.unix_seconds("blocked_ts"), "failed_users", "entered_users").collect()} == expected


@pytest.fixture(scope="module")
def actions_made_up() -> list[tuple]:
    rng = random.Random(4)
    return [
        (k, 1 if k % 3 == 0 else rng.randint(2, 40), 7 if k % 4 == 0 else rng.randint(1, 9), rng.choice(["pv", "pv", "pv", "cart", "buy", "PV"]), rng.randint(0, 3000))
        for k in range(2500)
    ]


@pytest.fixture(scope="module")
def actions(spark, actions_made_up):
    return spark.createDataFrame(actions_made_up, ACTIONS).withColumn("ts", F.timestamp_seconds("sec")).repartition(5).cache()


def test_sessions(actions, actions_made_up):
    expected, visits = Counter(), defaultdict(list)
    for _, user, _, kind, sec in sorted(actions_made_up, key=lambda r: r[4]):
        if not visits[user] or sec - visits[user][-1][1] >= 20:
            visits[user].append([sec, sec, 0, 0, 0])
        visit = visits[user][-1]
        visit[1] = sec
        for k, counts in enumerate([True, kind == "pv", kind == "buy"], 2):
            visit[k] += counts
    expected = Counter((user, *visit) for user, some in visits.items() for visit in some)
    found = shoppers.sessions_of(actions, 20).select("user_id", F.unix_seconds("start_ts"), F.unix_seconds("end_ts"), "actions", "views", "buys")
    assert Counter(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("slice_seconds", [30, 700])
def test_next_items(actions, actions_made_up, slice_seconds):
    moves, last = Counter(), {}
    for _, user, item, kind, sec in sorted(actions_made_up, key=lambda r: (r[4], r[0])):
        if kind == "pv":
            before, at = last.get(user, (item, 0))
            moves[before, item] += before != item and sec - at < 30
            last[user] = item, sec
    expected = set()
    for item in range(1, 10):
        ranked = sorted((-n, other) for (first, other), n in moves.items() if first == item and n)[:3]
        expected |= {(item, rank, other, -n) for rank, (n, other) in enumerate(ranked, 1)}
    found = shoppers.next_items_of(shoppers.page_views_of(actions), 3, 30, slice_seconds)
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("slice_seconds", [5, 100_000])
def test_purchase_paths(actions, actions_made_up, slice_seconds):
    expected, paths = set(), defaultdict(list)
    for line, user, item, kind, sec in sorted(actions_made_up, key=lambda r: (r[4], r[0])):
        path = paths[user, item]
        path.append((sec, kind))
        if kind == "buy":
            kinds = Counter(k for _, k in path)
            expected.add((line, user, item, sec, path[0][0], kinds["pv"], kinds["cart"]))
            path.clear()
    found = shoppers.purchase_paths_of(actions, slice_seconds)
    found = found.select("line_id", "user_id", "item_id", F.unix_seconds("bought_ts"), F.unix_seconds("first_ts"), "views", "carts").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_purchases_after_break_ins(spark, actions, actions_made_up):
    rng = random.Random(3)
    entries = [(k, rng.randint(1, 12), rng.randint(-100, 3000)) for k in range(150)]
    expected = set()
    for line, user, item, kind, sec in actions_made_up:
        near = [(at, k) for k, who, at in entries if who == user and at <= sec < at + 50]
        if kind == "buy" and near:
            expected.add((line, user, item, sec, max(near)[1], max(near)[0]))
    table = spark.createDataFrame(entries, "event_id bigint, user_id bigint, sec bigint").withColumn("success_ts", F.timestamp_seconds("sec"))
    found = logins.tainted_purchases(actions.where("behavior = 'buy'"), table, 50, 7)
    found = found.select("line_id", "user_id", "item_id", F.unix_seconds("bought_ts"), "break_in_event_id", F.unix_seconds("break_in_ts")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
