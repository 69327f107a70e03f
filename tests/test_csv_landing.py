"""Landing CSV folder: columns bound by each file's header; bad files skipped and reported."""

import os

import pytest

from particula.operators import readings as rd

# Made-up landing files: a.csv in local time with an outlier, b.csv with reordered columns.
A_CSV = """sensors_id,datetime,parameter,value
1,2024-06-01T01:00:00+01:00,pm25,10
1,2024-06-01T01:20:00+01:00,pm25,20
1,2024-06-01T01:40:00+01:00,pm25,30
1,2024-06-01T02:00:00+01:00,pm25,40
1,2024-06-01T03:00:00+01:00,pm25,500
3,2024-06-01T01:00:00+01:00,no2,999
"""

B_CSV = """value,parameter,datetime,sensors_id,units
8,pm25,2024-06-01T00:30:00+00:00,2,ug/m3
8,pm25,2024-06-01T01:30:00+00:00,2,ug/m3
NA,pm25,2024-06-01T02:30:00+00:00,2,ug/m3
"""


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


@pytest.fixture()
def landing(scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    _write(f"{root}/m1/a.csv", A_CSV)
    _write(f"{root}/m2/b.csv", B_CSV)
    _write(f"{root}/m2/c.csv", "foo,bar\n1,2\n")
    _write(f"{root}/m2/empty.csv", "")
    _write(f"{root}/m2/notes.txt", "sensors_id,parameter\n9,pm25\n")
    return root


def test_csv_folder_series_end_to_end(spark, landing, scratch_dir):
    from particula.plans.series import series_from_csv_folder

    series, files = series_from_csv_folder(spark, landing, save=True, output_dir=os.path.join(scratch_dir, "out"))
    assert [(r["datetime"].hour, r["pm25_hourly_avg"]) for r in series.orderBy("datetime").collect()] == [(0, 14.0), (1, 24.0)]
    assert files.where("status = 'accepted'").count() == 2
    with pytest.raises(ValueError):
        series_from_csv_folder(spark, landing, save=True, output_dir=None)


def test_csv_folder_without_readable_file_raises(spark, scratch_dir):
    from particula.plans.series import series_from_csv_folder

    root = os.path.join(scratch_dir, "junk")
    _write(f"{root}/c.csv", "foo,bar\n1,2\n")
    with pytest.raises(RuntimeError):
        series_from_csv_folder(spark, root)
