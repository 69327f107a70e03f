"""The series with approximate cutoffs, against the same steps in pandas."""

import numpy as np

from particula.operators.readings import station_zones
from particula.plans import series
from particula.sources import tables


def test_approximate_series_equals_its_steps_in_pandas(spark, smallest):
    """On sensors with few readings the approximate cutoff is the value at the exact rank."""
    readings = series.accepted_pm25(spark, smallest).select("location_id", "sensors_id", "datetime", "value").toPandas()
    zones = station_zones(tables.stations(spark, smallest)).toPandas()
    readings = readings.dropna(subset=["value"])
    cutoff = readings.groupby("sensors_id")["value"].transform(lambda v: np.quantile(v, 0.99, method="inverted_cdf"))
    kept = readings[readings["value"] <= cutoff].merge(zones, on="location_id")
    kept["datetime"] = kept["datetime"].dt.floor("h")
    by_sensor = kept.groupby(["zone_id", "sensors_id", "datetime"])["value"].mean()
    expected = by_sensor.groupby(["zone_id", "datetime"]).mean().to_dict()

    found = series.approx_hourly_series(spark, smallest).toPandas()
    assert len(found) == len(expected) > 0
    for row in found.itertuples():
        assert np.isclose(row.pm25_hourly_avg, expected[row.zone_id, row.datetime], rtol=1e-9)
