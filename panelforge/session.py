"""Session helpers: a shared work folder for lineage cuts and job outputs.

Jobs that write tables (the panel, cleaned sources, stream state) place them in a
fresh sub-folder of the cluster's shared checkpoint folder, read from the session
setting ``spark.checkpoint.dir``.  A machine-local temporary folder would not be
visible to other executors, so the library never invents one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "panelforge.work.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``panelforge.work.dir`` or ``spark.checkpoint.dir``."""
    for key in (WORK_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or panelforge.work.dir) "
        "to a folder every executor can read and write."
    )


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/panelforge/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back: cuts its lineage as a checkpoint does, in far less room."""
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it has none yet."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(f"{shared_folder(spark)}/panelforge/rdd-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
