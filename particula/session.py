"""Session settings the library relies on, and where it may write.

Jobs write intermediate and result tables under the shared folder named by
``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). The
library never invents a machine-local folder: on a cluster that folder must
be visible to every executor, so it has to come from the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    On a cluster it must come from ``spark.checkpoint.dir`` (or the
    SparkContext's checkpoint folder). In local mode, where every executor
    is a thread of one process on one machine, an unset folder is replaced
    by a fresh scratch folder, registered as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="particula-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor "
            "can read and write (for example an object-store or HDFS prefix)"
        )
    return root.rstrip("/")


def dataset_tag(tables_dir: str) -> str:
    """Short stable name for an input folder, used to keep outputs apart."""
    norm = os.path.normpath(str(tables_dir))
    base = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder under the shared root for outputs derived from ``tables_dir``."""
    return "/".join([shared_root(spark), "particula", dataset_tag(tables_dir), *parts])



def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and return the table read back.

    Cuts the lineage and gives Spark the table's real size, so a small table
    is broadcast and a large one is not.
    """
    path = f"{shared_root(df.sparkSession)}/particula/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
