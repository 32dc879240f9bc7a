"""Segmented ordered scans equal a brute-force scan, for any segment width."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import rolling

READING = "seq long, id string, ts long, vc int"

ids = st.sampled_from(["s1", "s2", "", None, "S1"])
levels = st.one_of(st.none(), st.integers(-5, 30), st.just(2147483647))
reading = st.tuples(ids, st.one_of(st.none(), st.integers(0, 40)), levels)


def _with_copies(rows, copies):
    """Give rows seq numbers and append exact copies of some of them."""
    numbered = [(i + 1, *r) for i, r in enumerate(rows)]
    return numbered + [numbered[c % len(numbered)] for c in copies]


def _brute(rows):
    """Per key, unique readings in seq order."""
    seen, per_key = set(), defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] not in seen:
            seen.add(r[0])
            per_key[r[1]].append(r)
    return per_key


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=25), copies=st.lists(st.integers(0, 50),
       max_size=4), width=st.sampled_from([1, 2, 3, 7, 1000]))
def test_rolling_sums(spark, rows, copies, width):
    data = _with_copies(rows, copies)
    df = spark.createDataFrame(data, READING)
    want = {}
    for key, rs in _brute(data).items():
        total = None
        for r in rs:
            if r[3] is not None:
                total = (total or 0) + r[3]
            want[r[0]] = (rs[0][2], r[2], total)
    first = {r.seq: (r.ts, r.vc_total) for r in rolling.rolling_sum_first_ts(df, width=width).collect()}
    last = {r.seq: (r.ts, r.vc_total) for r in rolling.rolling_sum_last_ts(df, width=width).collect()}
    assert first == {s: (f, t) for s, (f, _, t) in want.items()}
    assert last == {s: (ts, t) for s, (_, ts, t) in want.items()}
