"""The model's features of a small table made up for this test, against pandas."""

import numpy as np
import pandas as pd

from particula.plans.frame import FEATURE_SLOTS, SCALED_WEATHER, TARGET, feature_table


def test_feature_table_equals_its_steps_in_pandas(spark):
    n = 60
    i = np.arange(n)
    times = pd.date_range("2024-01-31", periods=n, freq="h")
    rows = pd.DataFrame({
        "zone_id": 1, "datetime": times, TARGET: (i * i % 17).astype(float), "temperature": i * 0.5,
        "humidity": (i * 7 % 31).astype(float), "windspeed": (i % 5).astype(float), "precip": (i % 3).astype(float),
        "winddir": i * 6.0, "hour": times.hour, "day_of_week": times.dayofweek, "month": times.month, "is_train": i < 48,
    })
    missing = {3, 50}
    weather = rows["temperature"].where(~rows.index.isin(missing))
    columns = list(rows.columns)
    values = rows.astype(object).assign(datetime=pd.Series(list(times.to_pydatetime()), dtype=object))
    data = [[None if c == "temperature" and k in missing else v for c, v in zip(columns, r, strict=True)]
            for k, r in enumerate(values.itertuples(index=False))]
    types = {"zone_id": "long", "datetime": "timestamp", "hour": "int", "day_of_week": "int", "month": "int", "is_train": "boolean"}
    split = spark.createDataFrame(data, ", ".join(f"{c} {types.get(c, 'double')}" for c in columns))
    found = feature_table(split).orderBy("datetime").toPandas()

    sides = rows.groupby("is_train")[TARGET]
    expected = {f"{TARGET}_lag{k}": sides.shift(k) for k in (1, 24)}
    expected |= {f"{TARGET}_roll{k}": sides.transform(lambda v, k=k: v.shift(1).rolling(k, min_periods=1).mean()) for k in (6, 24)}
    for column, period in (("hour", 24), ("day_of_week", 7), ("month", 12), ("winddir", 360)):
        expected[f"{column}_sin"] = np.sin(2 * np.pi * rows[column] / period)
        expected[f"{column}_cos"] = np.cos(2 * np.pi * rows[column] / period)
    for column in SCALED_WEATHER:
        values = weather if column == "temperature" else rows[column]
        values = values.fillna(values[rows["is_train"]].median())
        expected[column] = (values - values[rows["is_train"]].mean()) / values[rows["is_train"]].std(ddof=0)

    assert list(found.columns) == ["zone_id", "datetime", "is_train", TARGET, *FEATURE_SLOTS]
    for column in FEATURE_SLOTS:
        np.testing.assert_allclose(found[column].astype(float), expected[column], atol=1e-9, err_msg=column)
