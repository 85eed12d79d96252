"""Message validation: each rule, in order, on made-up message bodies."""

from __future__ import annotations

from datetime import datetime, timezone

from rackwatch.sources import schemas
from rackwatch.sources.messages import parse_messages

RECEIVED = datetime(2026, 5, 4, 1, 0, tzinfo=timezone.utc)

# Made-up message bodies, one per rule, with the reason each must get.
BODIES = [
    ('{"rack":12,"kind":"Temperature ","value":101.5,"ts":"2026-05-04T02:00:29.803+02:00"}', None),
    ('{"kind":"power","ts":"2026-05-04T00:00:01.000Z","rack":3}', None),
    ('{"rack":3,"kind":"power","value":null,"ts":"2026-05-04T00:00:01.000-05:00","fw":"1","debug":"x"}', None),
    ('{"rack":3,"kind":"power","value":7,"ts":"2026-05-04T00:00:01.000Z"}', None),
    ('{"rack":1,"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"}', None),
    (' {"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"} ', None),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"} trailing', "not_json"),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"}}', "not_json"),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"}{"rack":4}', "not_json"),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"},{"rack":4}', "not_json"),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"}]', "not_json"),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"},"end of body"]', "not_json"),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01.000Z"},42', "not_json"),
    (None, "not_json"),
    ("", "not_json"),
    ("PING", "not_json"),
    ("[]", "not_json"),
    ("null", "not_json"),
    ('{"rack":3,"kind":"temperat', "not_json"),
    ('{"rack":"3","kind":"power","ts":"2026-05-04T00:00:01.000Z"}', "bad_rack"),
    ('{"rack":null,"kind":"power","ts":"2026-05-04T00:00:01.000Z"}', "bad_rack"),
    ('{"kind":"power","ts":"2026-05-04T00:00:01.000Z"}', "bad_rack"),
    ('{"rack":3.5,"kind":"power","ts":"2026-05-04T00:00:01.000Z"}', "bad_rack"),
    ('{"rack":3,"kind":"humidity","ts":"2026-05-04T00:00:01.000Z"}', "bad_kind"),
    ('{"rack":3,"kind":null,"ts":"2026-05-04T00:00:01.000Z"}', "bad_kind"),
    ('{"rack":3,"kind":5,"ts":"2026-05-04T00:00:01.000Z"}', "bad_kind"),
    ('{"rack":3,"kind":"power"}', "bad_ts"),
    ('{"rack":3,"kind":"power","ts":"04/05/2026 01:02:03"}', "bad_ts"),
    ('{"rack":3,"kind":"power","ts":"2026-05-04T00:00:01Z"}', "bad_ts"),
    ('{"rack":3,"kind":"power","ts":"2026-13-04T00:00:01.000Z"}', "bad_ts"),
    ('{"rack":3,"kind":"power","ts":12345}', "bad_ts"),
    ('{"rack":3,"kind":"power","value":"n/a","ts":"2026-05-04T00:00:01.000Z"}', "bad_value"),
    ('{"rack":3,"kind":"power","value":"12.5","ts":"2026-05-04T00:00:01.000Z"}', "bad_value"),
    ('{"rack":3,"kind":"power","value":[1],"ts":"2026-05-04T00:00:01.000Z"}', "bad_value"),
]


def test_reasons_in_rule_order(spark):
    rows = [(i, 0, RECEIVED, None, b) for i, (b, _) in enumerate(BODIES)]
    parsed = parse_messages(spark.createDataFrame(rows, schemas.TELEMETRY_MESSAGES)).orderBy("msg_offset").collect()
    assert [r.reason for r in parsed] == [why for _, why in BODIES]
    first = parsed[0]
    assert first._rack == 12 and first._kind == "temperature" and first._value == 101.5
    assert first._ts.astimezone(timezone.utc) == datetime(2026, 5, 4, 0, 0, 29, 803000, tzinfo=timezone.utc)
    assert parsed[3]._value == 7.0


def golden_messages(spark):
    """The hand-built readings as a made-up message log; NaN is sent as JSON null."""
    import json
    import math

    from tests.golden import golden_rows

    rows = []
    for seq, rack, ts, _, kind, temperature, voltage in golden_rows():
        value = temperature if kind == "temperature" else voltage
        if value is not None and math.isnan(value):
            value = None
        stamp = ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"
        body = json.dumps({"ts": stamp, "kind": kind.upper() + " ", "rack": rack, "value": value})
        rows.append((seq, rack % 24, ts, str(rack), body))
    return rows


def test_golden_cases_through_the_message_log(spark):
    from rackwatch.plans import monitoring
    from rackwatch.sources.messages import valid_readings
    from tests.golden import expected_alerts, expected_warnings

    df = spark.createDataFrame(golden_messages(spark), schemas.TELEMETRY_MESSAGES)
    flags = monitoring.cascade(valid_readings(parse_messages(df)))
    got = sorted((r.rack_id, r.ts.astimezone(timezone.utc), r.avg_temperature) for r in flags.collect())
    assert got == expected_warnings()
    alerts = sorted((r.rack_id, r.ts.astimezone(timezone.utc)) for r in monitoring.alerts(flags).collect())
    assert alerts == expected_alerts()


def test_golden_cases_through_the_message_stream(spark):
    import os
    import tempfile

    from rackwatch.streaming import jobs as sj
    from tests.golden import expected_alerts, expected_warnings

    work = tempfile.mkdtemp(prefix="rackwatch-msg-")
    rows = golden_messages(spark)
    for i, chunk in enumerate([rows[:30][::-1], rows[30:][::-1]]):
        spark.createDataFrame(chunk, schemas.TELEMETRY_MESSAGES).coalesce(1).write.parquet(f"{work}/parts{i}")
        f = [x for x in os.listdir(f"{work}/parts{i}") if x.endswith(".parquet")][0]
        os.makedirs(work + "/feed", exist_ok=True)
        os.replace(f"{work}/parts{i}/{f}", f"{work}/feed/{i:05d}.parquet")
        os.utime(f"{work}/feed/{i:05d}.parquet", (1_000 + i, 1_000 + i))
    raw = sj.read_stream(spark, work + "/feed", schemas.TELEMETRY_MESSAGES)
    sj.await_all(sj.start_message_monitoring(raw, work + "/out", work + "/quarantine", work + "/ckpt"))
    warnings = sj.read_sink(spark, work + "/out/warnings", sj.FLAGS_SCHEMA)
    got = sorted((r.rack_id, r.ts.astimezone(timezone.utc), r.avg_temperature) for r in warnings.collect())
    assert got == expected_warnings()
    alerts = sj.read_sink(spark, work + "/out/alerts", sj.ALERTS_SCHEMA)
    assert sorted((r.rack_id, r.ts.astimezone(timezone.utc)) for r in alerts.collect()) == expected_alerts()
