"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from particula.session import shared_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder that all executors share and return the table read back.

    This computes `df` once and cuts its lineage, so a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/particula-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._written_to = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `written` made, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(table._written_to)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
