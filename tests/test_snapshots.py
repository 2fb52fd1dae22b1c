"""Daily snapshots against the features of the shortened log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmetry.operators import behavior
from clickmetry.plans import features
from clickmetry.plans.common import PERIOD, clicks
from clickmetry.runtime import Period


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_each_day_equals_the_features_of_the_log_up_to_then(spark, request, tables):
    folder = request.getfixturevalue(tables)
    snapshots = features.daily_behavior_snapshots(spark, folder).cache()
    log = clicks(spark, folder).cache()
    for day in (1, 2, 17, 30, 31):
        until = Period(PERIOD.start, PERIOD.start + dt.timedelta(days=day))
        expected = behavior.behavior_features(log.where(F.col("day") <= day), until)
        got = snapshots.where(F.col("as_of_day") == day).drop("as_of_day")
        assert got.columns == behavior.BEHAVIOR_COLUMNS and got.dtypes == expected.dtypes
        rows = got.collect()
        assert {r["usrid"]: r for r in rows} == {r["usrid"]: r for r in expected.collect()}
        assert len({r["usrid"] for r in rows}) == len(rows)

