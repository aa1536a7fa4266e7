"""Recommendations, linked accounts, cohorts and weekly charts against brute force."""

from __future__ import annotations

import random
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from conftest import rows

from marquee.operators import accounts, audience
from marquee.plans import streams
from marquee.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf_tiny):
    return {name: read_table(spark, sf_tiny, name) for name in ("users", "movies", "viewing_history")}


def linked(pairs):
    """Groups by repeated merging: {user: lowest user of the group}."""
    group = {u: u for u, _ in pairs}
    changed = True
    while changed:
        changed = False
        for device in {d for _, d in pairs}:
            own = [u for u, d in pairs if d == device]
            low = min(group[u] for u in own)
            for u in own:
                changed |= group[u] != low
                group[u] = low
    return group


def test_linked_accounts_equal_brute_force(spark):
    draw = random.Random(3)
    start = datetime(2024, 1, 1)
    chain = [(u, d) for u in range(100, 140) for d in (u, u + 1)]  # one long chain through 41 devices
    pairs = chain + [(draw.randrange(1, 90), draw.randrange(1000, 1070)) for _ in range(90)] + [(u, 5000) for u in range(200, 400)]
    draw.shuffle(pairs)
    views = [(u, d, start + timedelta(hours=h)) for u, d in pairs for h in (0, 1)]
    views += [(1, 100, start), (1, 100, start), (None, 7, start)]  # the same start twice is no home
    got = rows(accounts.linked_accounts(spark.createDataFrame(views, "user_id long, device_id long, start_time timestamp_ntz")))
    group = linked(pairs)
    size = Counter(group.values())
    assert sorted(got) == sorted((u, g, size[g]) for u, g in group.items() if size[g] > 1)
    empty = spark.createDataFrame([], "user_id long, device_id long, start_time timestamp_ntz")
    assert accounts.linked_accounts(empty).count() == 0


def test_cohorts_of_hand_built_rows(spark):
    users = spark.createDataFrame(
        [(1, date(2024, 1, 31)), (2, date(2024, 1, 1)), (3, date(2024, 3, 5)), (4, None)], "user_id long, registration_date date"
    )
    views = spark.createDataFrame(
        [(1, datetime(2024, 2, 1)), (1, datetime(2024, 2, 1)), (4, datetime(2024, 4, 1)), (3, datetime(2024, 3, 1)), (2, datetime(2023, 12, 31))],
        "user_id long, start_time timestamp_ntz",
    )
    january, march = date(2024, 1, 1), date(2024, 3, 1)
    assert sorted(rows(audience.cohort_retention(users, views))) == [
        (january, 1, 2, 1, 0.5), (january, 2, 2, 0, 0.0), (january, 3, 2, 0, 0.0), (march, 0, 1, 1, 1.0), (march, 1, 1, 0, 0.0),
    ]
    assert audience.cohort_retention(users, views.limit(0)).count() == 0


def test_weekly_charts_equal_brute_force_after_restarts(spark, tables, tmp_path):
    """Views come in three files, the last one after a restart; a replay changes nothing."""
    _, movies, views = tables.values()
    source, late = tmp_path / "data" / "viewing_history.parquet", tmp_path / "late"
    views.repartition(3).write.parquet(str(late))
    parts = sorted(late.glob("*.parquet"))
    source.mkdir(parents=True)
    movies.write.parquet(str(tmp_path / "data" / "movies.parquet"))
    for some in (parts[:2], parts[2:], []):
        for part in some:
            shutil.copy(part, source)
        got = rows(streams.weekly_charts_stream(spark, str(tmp_path / "data"), str(tmp_path / "run"), 1))
    title = dict(rows(movies, "movie_id", "title"))
    viewers = defaultdict(lambda: defaultdict(set))
    for movie, user, start in rows(views, "movie_id", "user_id", "start_time"):
        if movie in title:
            viewers[start.date() - timedelta(days=start.weekday())][movie].add(user)
    charts = {w: sorted(((-len(u), m) for m, u in by.items()))[:10] for w, by in viewers.items()}
    place = {(w, m): i for w, chart in charts.items() for i, (_, m) in enumerate(chart, 1)}
    want = [(w, i, m, title[m], viewers[w][m], place.get((w - timedelta(days=7), m))) for (w, m), i in place.items()]
    assert {r[:3]: r[3:] for r in got} == {r[:3]: (r[3], len(r[4]), r[5]) for r in want}
    assert len(got) == len(want)
