"""Payloads and API bodies must be one whole JSON document."""

from meshspark.sources import api

# Malformed texts made up for these tests.
TRAILING = ['{"event_id":1} x', '{"event_id":1}{"event_id":2}', '{"event_id":1}]', '{"event_id":1},{"event_id":2}',
            '{"event_id":1},', '{"event_id":1}],[', '{"event_id":1}"']


def test_body_followed_by_markup_is_quarantined(spark):
    body = '{"records":[{"product_id":"P1"}]}'
    rows = spark.createDataFrame([(1, "u", 200, body), (2, "u", 200, body + "<html>")],
                                 "request_id BIGINT, endpoint STRING, status INT, body STRING")
    assert [r["request_id"] for r in api.product_rows(rows).collect()] == [1]
    assert [(r["request_id"], r["reason"]) for r in api.failed_requests(rows).collect()] == [(2, "unparseable")]
