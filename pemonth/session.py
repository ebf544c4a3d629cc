"""Where the package keeps what it writes: under the cluster's shared folder.

Published tables, quarantines, exports and stream checkpoints go below the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must name shared
storage; only a local-mode session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        path = tempfile.mkdtemp(prefix="pemonth-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def new_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's output under the shared folder."""
    return f"{shared_dir(spark)}/pemonth/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan a single time
    and keeps the copy columnar, so later scans prune columns and push filters."""
    return rewrite(df, new_location(df.sparkSession, purpose))


def rewrite(df: DataFrame, path: str) -> DataFrame:
    """``materialize`` into a folder of the running job, in place of the copy it wrote
    there before: a job of many steps keeps one copy, not one for each step."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str, schema, source: str = "parquet") -> DataFrame | None:
    """What lies at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
