"""Physical plans: no Python row evaluation, filters and projections at the scan, no single-partition exchange."""

import os

import pytest

from particula.plans import frame, series

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]


@pytest.mark.parametrize(
    "name,build",
    [
        ("zone_series", lambda s, d: series.zone_series_frame(s, d)),
        ("pooled", lambda s, d: series.pooled_hourly_series(s, d)),
        ("typed", lambda s, d: series.typed_readings_frame(s, d)),
        ("zone_parameter", lambda s, d: series.zone_parameter_hourly_series(s, d)),
    ],
)
def test_reading_plans_stay_in_the_jvm_and_prune(spark, data_root, name, build):
    plan = _plan(spark, build(spark, os.path.join(data_root, "sf0.001")), name)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    if name != "typed":
        # Only the typed readings keep every column; the series plans never read received_at.
        assert not any("received_at" in line for line in read_schemas)


def test_pollutant_filter_reaches_the_scan(spark, data_root):
    plan = _plan(spark, series.zone_series_frame(spark, os.path.join(data_root, "sf0.001")), "zs")
    assert "EqualTo(parameter,pm25)" in plan


def test_feature_plan_has_no_python(spark, data_root):
    split = frame.split_frame(frame.modelling_frame(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(spark, frame.feature_table(split), "features")
    assert not any(node in plan for node in PYTHON_NODES)
