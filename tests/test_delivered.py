"""Whole delivered files: quote-aware records against Python's own CSV reader, and the report's rules."""

import csv
import datetime as dt
import io
import os
import random

import pytest
from particula.sources.delivered import delivered_folder, file_lines, file_report, parsed_files

SCHEMA = "file_path string, zone_id bigint, body string"


def test_records_equal_the_csv_module(spark):
    rng = random.Random(1)
    fields = ["", "a", "pm25", " x ", "Park, North", 'say "no"', "two\nlines", "two\r\nlines", '"', ",", "µg/m³", '""']
    bodies, expected = [], []
    for _ in range(400):
        out = io.StringIO()
        rows = [["parameter", *(f"c{k}" for k in range(11))]] + [rng.choices(fields, k=rng.randint(1, 12)) for _ in range(rng.randint(0, 6))]
        end = rng.choice(["\n", "\r\n"])
        writer = csv.writer(out, lineterminator=end, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for row in rows:
            writer.writerow(row)
            out.write(end * rng.choice([0, 0, 1, 3]))
        bodies.append(out.getvalue()[: -len(end)] if rng.random() < 0.5 else out.getvalue())
        read = [r for r in csv.reader(io.StringIO(bodies[-1], newline="")) if r]
        expected.append(read)
    files = spark.createDataFrame([(f"{k}.csv", 1, b) for k, b in enumerate(bodies)], SCHEMA)
    found = parsed_files(files, required="parameter").select("file_path", "names", "lines").collect()
    assert {r.file_path: [r.names, *r.lines] for r in found} == {f"{k}.csv": rows for k, rows in enumerate(expected)}


def test_report(spark):
    head = "sensors_id,parameter,value"
    # Made-up files, some deliberately broken.
    cases = {
        "ok.csv": (f"{head}\n1,pm25,5\r\n1,pm25,5\n\n  \n2,PM25,4\n3", "accepted", None, 4, 2),
        "quoted.csv": ('"sensors_id","parameter","value"\n"a, ""b""\nc",pm25,"1"', "accepted", None, 1, 1),
        "header.csv": (head, "accepted", None, 0, 0),
        "extra.csv": (f"{head}\n1,pm25,5,", "rejected", "too_many_fields", 0, 0),
        "case.csv": ("sensors_id,Parameter\n1,pm25,7", "rejected", "no_parameter", 0, 0),
        "junk.csv": ("foo,bar\n1,2", "rejected", "no_parameter", 0, 0),
        "open.csv": (f'{head}\n1,pm25,"never, closed\n2,pm25,3', "accepted", None, 1, 1),
        "empty.csv": ("", "rejected", "empty", 0, 0),
        "null.csv": (None, "rejected", "empty", 0, 0),
        "notes.txt": (f"{head}\n1,pm25,5", "ignored", None, 0, 0),
        "upper.CSV": (f"{head}\n1,pm25,5", "ignored", None, 0, 0),
        "tmp.csv.tmp": ("", "ignored", None, 0, 0),
        "mark.csv": ("\ufeffparameter\npm25", "accepted", None, 1, 1),
        "long.csv": (head + "\n1,pm25,5" * 60_000, "accepted", None, 60_000, 60_000),
    }
    files = spark.createDataFrame([(p, 1, c[0]) for p, c in cases.items()], SCHEMA)
    found = file_report(parsed_files(files, required="parameter")).collect()
    assert {r.file_path: tuple(r)[1:] for r in found} == {p: c[1:] for p, c in cases.items()}
    assert file_report(parsed_files(files.limit(0), required="parameter")).count() == 0


def test_lines_of_a_folder_bind_by_name(spark, scratch_dir):
    for path, text in {"m 1/a+b.csv": "value,parameter\n 5,pm25\nn/a,pm25\n7", "m2/c.csv": "parameter,note,value\nno2,x,NaN\n", "m2/d.csv": ""}.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/in/{path}"), exist_ok=True)
        with open(f"{scratch_dir}/in/{path}", "w") as f:
            f.write(text)
    zones = spark.createDataFrame([("m 1/a+b.csv", 7)], "file_path string, zone_id int")
    files = delivered_folder(spark, f"{scratch_dir}/in", zones, zone_id=3)
    parsed = parsed_files(files, required="parameter")
    lines = file_lines(parsed, ["parameter", "value", "units"])
    assert sorted(map(tuple, lines.collect()), key=repr) == sorted([
        ("m 1/a+b.csv", 7, "pm25", " 5", None), ("m 1/a+b.csv", 7, "pm25", None, None), ("m 1/a+b.csv", 7, None, "7", None),
        ("m2/c.csv", 3, "no2", None, None),
    ], key=repr)
    assert {r.reason for r in parsed.collect()} == {None, "empty"}
