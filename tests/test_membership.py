"""Registry joins give the same rows whether the registry is broadcast or shuffled."""

from __future__ import annotations

import os

from collections import Counter

from rackwatch.operators.membership import drop_members, flag_members, keep_members
from rackwatch.sources.tables import read_rack_readings, read_racks, table_path
from tests.compare import spark_rows


def _tables(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return read_rack_readings(spark, table_path(data, "rack_readings")), read_racks(spark, table_path(data, "racks"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_and_shuffle_paths_agree(spark):
    readings, racks = _tables(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for join in (keep_members, drop_members):
            small = join(readings, racks, "rack_id")
            large = join(readings, racks, "rack_id", limit=0)
            assert "BroadcastExchange" in _plan(small)
            assert "BroadcastExchange" not in _plan(large)
            assert Counter(spark_rows(small)) == Counter(spark_rows(large))
        a = flag_members(readings, racks, "rack_id", "known")
        b = flag_members(readings, racks, "rack_id", "known", limit=0)
        assert Counter(spark_rows(a)) == Counter(spark_rows(b))
        assert a.count() == readings.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
