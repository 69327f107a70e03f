"""Delivered CSV files held as whole texts, read with plain DataFrame functions.

``files`` has one row per file: ``file_path``, ``zone_id`` and ``body``, the file's text.
``delivered_folder`` makes such a table from a folder. Files may name their columns in any order,
so each file's fields are bound by its own header. A quoted field may hold commas, doubled quotes
and line breaks. Lines end in LF, CRLF or CR, and blank lines don't count.

A file's text is one value, so single files must fit in a task's memory; many files spread freely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.sources.csv_landing import MISSING_TOKENS

# A quoted field up to its closing quote (or the end of the text), or an unquoted one.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z)[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?+'
_RECORD = f"({_FIELD}(?:,{_FIELD})*+)"


def delivered_folder(spark: SparkSession, root: str, zones: DataFrame | None = None, *, zone_id: int = 0) -> DataFrame:
    """Every object at any depth under ``root`` as ``file_path``, ``zone_id`` and ``body``.

    ``zones`` gives a ``zone_id`` per ``file_path``, relative to ``root``; files that it doesn't
    list, and all files without it, get the ``zone_id`` argument.
    """
    folder = root.rstrip("/").split("://")[-1].lstrip("/")
    below = lambda path: F.regexp_replace(path, f"^.*?\\Q{folder}/\\E", "").alias("file_path")
    read = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    # Reading passes over empty files; only the listing has them, with encoded paths.
    listed = spark.createDataFrame([(path.replace("+", "%2B"),) for path in read.inputFiles()], "path string")
    texts = read.select(below("path"), F.col("content").cast("string").alias("body"))
    files = listed.select(below(F.url_decode("path"))).join(texts, "file_path", "left")
    if zones is None:
        return files.withColumn("zone_id", F.lit(zone_id).cast("bigint"))
    found = files.join(zones.select("file_path", F.col("zone_id").cast("bigint")), "file_path", "left")
    return found.withColumn("zone_id", F.coalesce("zone_id", F.lit(zone_id)))


def _fields(record: Column) -> Column:
    """A record's fields, without the quotes around them."""
    # With a comma in front, no field is an empty match.
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    inner = lambda f: F.replace(F.regexp_replace(f, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))


def parsed_files(files: DataFrame, *, required: str) -> DataFrame:
    """Add each file's ``names`` (its header's fields), ``lines`` (those of its data lines), ``status`` and ``reason``.

    ``status`` is 'ignored' if the path doesn't end in ``.csv``; else 'rejected', with the first
    ``reason`` that holds: 'empty' (no text), ``no_<required>`` (no column is named exactly so) or
    'too_many_fields' (a line has more fields than the header); else 'accepted'. A null text is empty.
    """
    text = F.regexp_replace(F.coalesce("body", F.lit("")), "\\A\ufeff", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: F.trim(r) != "")
    parsed = files.withColumn("lines", F.transform(records, _fields))
    parsed = parsed.withColumns({"names": F.get("lines", F.lit(0)), "lines": F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))})
    reason = (
        F.when(F.col("names").isNull(), "empty")
        .when(~F.array_contains("names", required), f"no_{required}")
        .when(F.exists("lines", lambda line: F.size(line) > F.size("names")), "too_many_fields")
    )
    ignored = ~F.col("file_path").endswith(".csv")
    status = F.when(ignored, "ignored").when(reason.isNotNull(), "rejected").otherwise("accepted")
    return parsed.withColumns({"status": status, "reason": F.when(~ignored, reason)})


def _value(line: Column, name: str) -> Column:
    """The field of a named column; null where the file or the line lacks it."""
    at = F.array_position("names", F.lit(name)).cast("int")
    return F.when(at > 0, F.get(line, at - 1))


def file_report(parsed: DataFrame, *, pollutant: str = "pm25") -> DataFrame:
    """Per file: ``status``, ``reason``, its data lines ``n_rows``, and ``n_pm25`` of the pollutant.

    Both counts are 0 for files that were not accepted.
    """
    accepted = F.col("status") == "accepted"
    of_pollutant = F.filter("lines", lambda line: _value(line, "parameter") == pollutant)
    count = lambda lines: F.when(accepted, F.size(lines)).otherwise(0).cast("bigint")
    return parsed.select("file_path", "status", "reason", count("lines").alias("n_rows"), count(of_pollutant).alias("n_pm25"))


def file_lines(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The data lines of accepted files: ``file_path``, ``zone_id`` and the named columns as text.

    Fields that are missing, or written as a missing value, are null.
    """
    lines = parsed.where("status = 'accepted'").select("file_path", "zone_id", "names", F.explode("lines").alias("line"))
    values = {c: _value(F.col("line"), c) for c in columns}
    return lines.select("file_path", "zone_id", *[F.when(~F.trim(v).isin(MISSING_TOKENS), v).alias(c) for c, v in values.items()])
