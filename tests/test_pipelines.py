"""Continuous pipeline starters, run to the end of a small topic dump."""

from __future__ import annotations

import datetime as dt

from meshspark.operators import monitoring as M
from meshspark.operators import quality as Q
from meshspark.sources import api


def test_report_helpers(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "i BIGINT, s STRING")
    r1, r2 = Q.quality_report(df, "p", 1), Q.quality_report(df, "p", 2)
    assert M.history_of(spark, [r1, r2]).count() == 2
    message = M.alert_message(r1, M.default_rules(spark)).collect()
    assert len(message) == 1 and "Alert: s_completeness = 0.000000" in message[0]["message"]


def test_requests_frame(spark):
    frame = api.requests_frame(spark, [("https://example.invalid/p", {"page": "1", "category": "toys"})])
    row = frame.collect()[0]
    assert row["request_id"] == 1 and [p["key"] for p in row["params"]] == ["page", "category"]
