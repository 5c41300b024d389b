"""Tests that alerts flag spikes, outages of any length and stopped worker roles, but not normal hours."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from gevel.equivalent_sql import load_sql_statement
from gevel.plans import anomalies
from gevel.sources.tables import FETCH_LOG
from tests.compare import collect_rows, run_duckdb_query
from tests.made_up import CAPTCHA_PAGE_TITLE, at, make_df


def test_alert_values_match_hourly_aggregates(result_of, data_dir):
    hourly_counts = defaultdict(Counter)
    for window in run_duckdb_query(data_dir, load_sql_statement("stream_fetch_health")):
        role = window.pop("role")
        hour = window.pop("window_start").replace(minute=0)
        hourly_counts[role, hour].update(window, volume=window["requests"])
    for request in run_duckdb_query(data_dir, load_sql_statement("requests")):
        hourly_counts[
            request["role"],
            request["fetched_at"].replace(minute=0, second=0, microsecond=0),
        ].update(blocked=request["blocked"])
    for alert in collect_rows(result_of(anomalies.fetch_anomaly_alerts)):
        assert (
            alert["observed"]
            == hourly_counts[alert["role"], alert["hour_start"]][alert["measure"]]
        )
        assert (alert["score"] > 0) == (alert["observed"] > alert["expected"])


def test_detects_captcha_spikes_in_bursty_traffic(spark, samples):
    alerts = collect_rows(anomalies.fetch_anomaly_alerts(spark, str(samples / "sf0.1")))
    spike_hours = {
        alert["hour_start"]
        for alert in alerts
        if (alert["role"], alert["measure"]) == ("scraper", "captchas")
    }
    assert spike_hours >= {datetime(2025, 7, 21, 9), datetime(2025, 7, 30, 14)}
    assert len({alert["hour_start"] for alert in alerts}) < 20


@pytest.mark.parametrize("outage_hours", [1, 6, 7, 15])
def test_flags_exactly_the_injected_anomalies(spark, outage_hours):
    outages = {
        ("Scraper", hour) for hour in (*range(10, 10 + outage_hours), *range(55, 60))
    }
    spikes = {("Scraper", 40): {"status": 403}} | {
        ("Crawler", hour): {"title": CAPTCHA_PAGE_TITLE} for hour in range(20, 32)
    }
    rng, fetch_log = random.Random(3), []
    for role, hour in (
        (role, hour) for role in ("Crawler", "Scraper") for hour in range(60)
    ):
        baseline_volume = round(
            100 + 20 * math.sin(hour * math.tau / 24)
        ) + rng.randrange(-10, 10)
        for _ in range(
            0
            if (role, hour) in outages
            else 500 if (role, hour) == ("Scraper", 30) else baseline_volume
        ):
            request = {
                "request_id": len(fetch_log),
                "worker": f"{role}-a",
                "fetched_at": at(60 * hour),
            }
            request["status"] = 403 if rng.random() < 0.02 else 200
            fetch_log.append(
                request | (spikes.get((role, hour), {}) if rng.random() < 0.5 else {})
            )

    expected = {(*role_hour, "volume", False) for role_hour in outages} | {
        ("Scraper", 30, "volume", True)
    }
    for role_hour, overrides in spikes.items():
        expected |= {
            (*role_hour, "blocked", True),
            (*role_hour, "captchas" if "title" in overrides else "status_403", True),
        }
    hour_by_start = {at(60 * hour - 30): hour for hour in range(60)}
    assert expected == {
        (
            alert["role"].title(),
            hour_by_start[alert["hour_start"]],
            alert["measure"],
            alert["score"] > 0,
        )
        for alert in collect_rows(
            anomalies.detect_anomalies(make_df(spark, FETCH_LOG, fetch_log))
        )
    }
