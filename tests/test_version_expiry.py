"""Expiry of table versions, on the small tables."""

from cauce.plans.refine import Layers
from cauce.plans.specs import SPECS, TABLES
from cauce.plans.version_expiry import expire_table_versions


def test_versions_of_the_last_week_stay_readable(spark, small):
    got = {(r.table_name, r.batch_time): r.row_count for r in expire_table_versions(spark, small).collect()}
    seen = {t: Layers(spark, small).read_extracts(t).select("batch_time", SPECS[t].key).toPandas()
            for t in TABLES}
    now = max(df["batch_time"].max() for df in seen.values())
    want = {}
    for table, df in seen.items():
        times = sorted(df["batch_time"].unique())
        for time, later in zip(times, [*times[1:], None]):
            if later is None or (now - later).days < 7:
                want[table, time.to_pydatetime()] = df[df["batch_time"] <= time].iloc[:, 1].nunique()
    assert got == want
