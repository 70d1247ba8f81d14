"""Days and sessions are the same whatever time zone the session shows timestamps in."""

from __future__ import annotations

import datetime as dt

import pytest
from plover.plans.arrivals import late_arrival_report
from plover.plans.views import article_daily_views, article_view_sessions
from plover.sources.tables import read_table


@pytest.fixture
def in_zone(spark):
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("query", [article_daily_views, late_arrival_report])
def test_reports_by_day(spark, sf0001, in_zone, query):
    found = []
    for zone in ("UTC", "America/New_York"):
        in_zone(zone)
        found.append(sorted(map(repr, query(spark, sf0001).collect())))
    assert found[0] == found[1]
