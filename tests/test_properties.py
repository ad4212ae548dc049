"""Properties of the core operators on generated inputs."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gustline.operators import stats, upsert, windows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

writes = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),       # key
                            st.integers(0, 5),                       # time
                            st.sampled_from(["t1", "t2"]),           # topic
                            st.integers(0, 3),                       # offset
                            st.integers(-50, 50)),                   # value
                  min_size=1, max_size=40, unique_by=lambda w: (w[1], w[2], w[3]))

temps = st.lists(st.tuples(st.sampled_from(["s1", "s2"]),
                           st.integers(-99999, 99999).map(lambda x: x / 10)),
                 min_size=1, max_size=30)


def _latest(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, t int, topic string, o int, v int").repartition(partitions)
    return sorted(tuple(r) for r in upsert.latest_per_key(df, ["k"], ["t", "topic", "o"], ["v"]).collect())


@SETTINGS
@given(rows=writes)
def test_last_write_wins_ignores_order_and_split(spark, rows):
    expected = {}
    for k, t, topic, o, v in sorted(rows, key=lambda w: (w[1], w[2], w[3])):
        expected[k] = v
    assert _latest(spark, rows, 1) == sorted(expected.items())
    assert _latest(spark, list(reversed(rows)), 3) == sorted(expected.items())


@SETTINGS
@given(rows=writes)
def test_last_write_wins_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, topic string, o int, v int")
    once = upsert.latest_per_key(df, ["k"], ["t", "topic", "o"])
    twice = upsert.latest_per_key(once, ["k"], ["t", "topic", "o"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


@SETTINGS
@given(rows=temps)
def test_monthly_statistics_bounds(spark, rows):
    df = spark.createDataFrame([(w, 2024, 1, t) for w, t in rows],
                               "wsid string, year int, month int, temperature double")
    for r in stats.monthly_statistics(df).collect():
        assert r.low <= r.mean + 1e-9 and r.mean <= r.high + 1e-9
        assert r.variance >= 0 and abs(r.stdev ** 2 - r.variance) <= 1e-6 * max(1.0, r.variance)


@SETTINGS
@given(rows=temps, n=st.integers(1, 4), blocks=st.sampled_from([2, 3, 1024]))
def test_window_means_are_exact(spark, rows, n, blocks):
    points = spark.createDataFrame([(w, i % 5, t) for i, (w, t) in enumerate(rows)],
                                   "g string, slot long, v double").repartition(3)
    got = {(r.g, r.slot): (r.mean, r.readings) for r in windows.slot_means(points, n, blocks).collect()}
    expected = {}
    for g in {w for w, _ in rows}:
        for b in range(0, 5 + n):
            vals = [Fraction(str(t)) for i, (w, t) in enumerate(rows)
                    if w == g and b - n < i % 5 <= b]
            if vals:
                expected[(g, b)] = (float(sum(vals) / len(vals)), len(vals))
    assert got == expected
