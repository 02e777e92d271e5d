"""Property tests: random event sets, the sequence rules must match their
step-by-step models, and the pair alerts must equal the two-step pattern."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_sequences import T0, _bursts, _orders, _runs, bursts_model, orders_model, runs_model

login_events = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.sampled_from(["fail", "fail", "success", None]),
        st.integers(0, 40),
    ),
    min_size=1,
    max_size=60,
).map(lambda rows: [(u, i + 1, t, T0 + off) for i, (u, t, off) in enumerate(rows)])

order_events = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["create", "pay", "other"]), st.integers(0, 400)),
    min_size=1,
    max_size=60,
).map(lambda rows: [(o, i + 1, t, T0 + off) for i, (o, t, off) in enumerate(rows)])

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(events=login_events, gap=st.integers(1, 4))
def test_login_rules_hold_on_random_events(spark, events, gap):
    slice_s = 2 * gap + 1
    assert _bursts(spark, events, gap, 2, slice_s) == bursts_model(events, gap, 2)
    pairs = _runs(spark, events, 2, gap, slice_s)
    assert pairs == runs_model(events, 2, gap)
    assert pairs == _runs(spark, events, 2, gap)


@SETTINGS
@given(events=order_events, within=st.integers(5, 60))
def test_order_rules_hold_on_random_events(spark, events, within):
    for strict in (True, False):
        assert _orders(spark, events, within, strict, within + 3) == orders_model(events, within, strict)
