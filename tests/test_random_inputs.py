"""Random small inputs checked against direct Python definitions (hypothesis)."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators.joins import interval_join
from marquee.operators.ranking import dedup_views
from marquee.schema import SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2024, 1, 1)


def chain_walk(views, max_len):
    """The chain as defined: start at the lowest view_id, then repeatedly the lowest
    view_id whose start is strictly later than the current link's."""
    out = []
    for user in {u for _, u, _ in views}:
        mine = sorted((v, s) for v, u, s in views if u == user)
        link = mine[0]
        out.append((user, link[0], 1))
        for k in range(2, max_len + 1):
            later = [x for x in mine if x[1] > link[1]]
            if not later:
                break
            link = later[0]
            out.append((user, link[0], k))
    return sorted(out)


_day = st.one_of(st.none(), st.integers(0, 40))


def overlap_pairs(left, right):
    out = []
    for k1, a, s1, e1 in left:
        for k2, b, s2, e2 in right:
            if k1 != k2:
                continue
            starts = [x for x in (s1, s2) if x is not None]
            ends = [x for x in (e1, e2) if x is not None]
            if starts and ends and max(starts) <= min(ends):
                out.append((k1, a, b, max(starts), min(ends)))
    return sorted(out, key=str)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 2), _day, _day), max_size=8),
    st.lists(st.tuples(st.integers(1, 2), _day, _day), max_size=8),
    st.booleans(),
)
def test_interval_join_matches_pairs(spark, lrows, rrows, hot):
    def day(x):
        return None if x is None else dt.date(2024, 1, 1) + dt.timedelta(days=x)

    left = [(k, f"l{i}", day(s), day(e)) for i, (k, s, e) in enumerate(lrows)]
    right = [(k, f"r{i}", day(s), day(e)) for i, (k, s, e) in enumerate(rrows)]
    ls = spark.createDataFrame(left, "user_id bigint, var1 string, valid_from_dttm date, valid_to_dttm date")
    rs = spark.createDataFrame(right, "user_id bigint, var2 string, valid_from_dttm date, valid_to_dttm date")
    got = rows(interval_join(ls, rs, hot_key_rows=0 if hot else 10_000, bucket_days=3))
    assert sorted(got, key=str) == overlap_pairs(left, right)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(1, 2), st.integers(0, 2), st.integers(0, 100)), min_size=1, max_size=30))
def test_dedup_keeps_lowest_id_per_event(spark, data):
    # Rows sharing a view_id are copies, as in the stored table.
    first = {}
    for vid, u, h, pct in data:
        first.setdefault(vid, (vid, u, 1, 1, T0 + dt.timedelta(hours=h), None, pct, T0))
    table = [first[v] for v, *_ in data]
    df = spark.createDataFrame(table, SCHEMAS["viewing_history"])
    best = {}
    for r in first.values():
        key = (r[1], r[2], r[4], r[3])
        if key not in best or r[0] < best[key][0]:
            best[key] = r
    assert sorted(rows(dedup_views(df))) == sorted(best.values())
