"""Approximate IP statistics stay within their bounds of the exact answers."""

from __future__ import annotations

from logtide.operators import clients
from logtide.sources.tables import read_processed_logs

from .conftest import duck_for


def test_scanner_detection_flags_the_dominant_ip(spark, sf001):
    rows = {r.ip_address: r for r in clients.scanner_ips(read_processed_logs(spark, sf001)).collect()}
    top = duck_for(sf001).sql(
        "SELECT ip_address FROM processed_logs WHERE ip_address <> '' GROUP BY 1 "
        "ORDER BY count(*) DESC LIMIT 1").fetchall()[0][0]
    assert rows[top].classification == "scanner"
    assert all(r.classification in ("scanner", "crawler") for r in rows.values())
