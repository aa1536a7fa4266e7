"""The chained nightly job: every step's output agrees with its inputs."""

from __future__ import annotations

from conftest import rows

from marquee.operators import changes as M
from marquee.operators.ranking import dedup_views
from marquee.plans.nightly import nightly_refresh
from marquee.sources.catalog_feed import catalog_ingest
from marquee.tables import load


def test_nightly_counts_add_up(spark, sf_tiny):
    out = {(s, t): n for s, t, n in rows(nightly_refresh(spark, sf_tiny))}
    db = load(spark, sf_tiny, "users", "movies", "viewing_history", "signups", "catalog_raw", "devices")
    accepted, _ = M.register_signups(db["users"], db["signups"])
    ingested, _ = catalog_ingest(db["catalog_raw"], db["movies"])
    assert out[("load", "users")] == db["users"].count() + accepted.count()
    assert out[("load", "movies")] == db["movies"].count() + ingested.count()
    clean = dedup_views(db["viewing_history"]).count()
    assert out[("views", "viewing_history")] + out[("views", "viewing_history_archive")] == clean
    assert out[("tiers", "users")] == out[("load", "users")]
    assert out[("devices", "devices")] == db["devices"].count()
    assert out[("reports", "user_360")] == out[("tiers", "users")]
    assert out[("reports", "movie_scorecard")] == out[("load", "movies")]
