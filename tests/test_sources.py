"""Landing ingestion: CSV round trips, quote-response validation, the landing audit and
layered table writes."""

from __future__ import annotations

import datetime as dt
import tempfile
from strata.sources.quotes import ingest_quote_payloads, request_window


def test_quote_payload_validation(spark):
    ok = '{"@odata.context":"c","value":[{"cotacaoCompra":5.1,"dataHoraCotacao":"2026-01-02 13:00:00.000"},' \
         '{"cotacaoCompra":"5.2","dataHoraCotacao":"2026-01-05 13:00:00.000","extra":1}]}'
    payloads = [
        (1, ok), (1, ok),  # a copy landed twice
        (2, '{"@odata.context":"c","value":[]}'),
        (3, "<html>error</html>"), (4, "null"), (5, "[]"), (6, '{"value":[]}'),
        (7, '{"@odata.context":"c","value":null}'), (8, '{"@odata.context":"c","value":{"a":1}}'),
        (9, '{"@odata.context":"c","value":[{"cotacaoCompra":5.1,"dataHoraCotacao":"t"},{"cotacaoCompra":null,"dataHoraCotacao":"t"}]}'),
        (10, '{"@odata.context":"c","value":[{"cotacaoCompra":5.1}]}'),
        (11, '{"@odata.context":"c","value":[{"cotacaoCompra":"abc","dataHoraCotacao":"t"}]}'),
        (12, '{"@odata.context":"c","value":[{"cotacaoCompra":5,"dataHoraCotacao":3}]}'),
        (13, ""),
    ]
    df = spark.createDataFrame(payloads, "payload_id bigint, payload string")
    quotes, rejected = ingest_quote_payloads(df)
    assert sorted(tuple(r) for r in quotes.collect()) == [(1, 5.1, "2026-01-02 13:00:00.000"),
                                                         (1, 5.2, "2026-01-05 13:00:00.000")]
    reasons = {r.payload_id: r.reason for r in rejected.collect()}
    assert sorted(reasons) == [3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13]
    assert reasons[3] == "not valid JSON" and reasons[5] == "not a JSON object"
    assert reasons[6] == "missing @odata.context" and reasons[8] == "value is not an array"
    assert reasons[10] == "quote time missing or not text" and reasons[11] == "rate missing or not a number"


def test_default_request_window_uses_service_time_zone():
    start, end = request_window(None, " ", dt.datetime(2026, 12, 31, 2, 30, tzinfo=dt.timezone.utc))
    assert (start, end) == (dt.date(2026, 12, 23), dt.date(2026, 12, 30))
    assert request_window("01-02-2026", "01-09-2026") == (dt.date(2026, 1, 2), dt.date(2026, 1, 9))
