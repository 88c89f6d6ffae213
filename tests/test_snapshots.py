"""Newest snapshots within a scope: the rows, and that a large region is not gathered in one task."""

import datetime as dt

from cnpguard.operators.snapshots import latest_snapshot


def test_rows_stay_in_place_when_regions_are_few(spark):
    days = [dt.date(2023, 7, 30), dt.date(2023, 7, 31)]
    rows = [(i, None if i % 50 == 0 else "CA" if i % 50 == 1 else "US", days[i % 2]) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, region string, snap_date date")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        out = latest_snapshot(df, scope=["region"])
        assert "BroadcastHashJoin" in out._jdf.queryExecution().sparkPlan().toString()
        top = {region: max(d for _, r, d in rows if r == region) for region in {r for _, r, _ in rows}}
        assert sorted(r["id"] for r in out.collect()) == [i for i, region, day in rows if day == top[region]]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
