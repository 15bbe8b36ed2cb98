"""Where jobs put the tables they write.

Written tables go under the shared folder the session names in
`spark.checkpoint.dir`, which every executor can reach, so a lost executor
never takes a job's output with it.  Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder; a new temporary one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="roadstats-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder all executors share"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's output."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_root(spark)}/roadstats/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, name: str = "saved"):
    """`df` computed now and saved as a Parquet table in the shared folder.

    Used where one result feeds several branches of a plan: the branches then
    read the saved table (only the columns each needs) instead of each
    recomputing it, the lineage is cut, and the saved rows survive the loss of
    the executors that computed them.  Parquet keeps a large intermediate
    table compact, unlike row-serialised checkpoint files.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list:
    """Hadoop paths of the files and folders that match, on whatever storage the pattern names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath() for f in found]


def path_on_storage(spark: SparkSession, folder: str) -> str:
    """The absolute path of `folder` on its storage, without scheme and host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()


def new_version(folder: str) -> str:
    """A subfolder of `folder` for one complete run; later versions sort after earlier ones."""
    return f"{folder.rstrip('/')}/version={time.time_ns():020d}"


def latest_version(spark: SparkSession, folder: str, last_table: str) -> str | None:
    """The newest version in which `last_table`, the one a run writes last, is complete.

    Readers of a versioned folder so see either all of a run or none of it, and
    a new run replaces the one before without deleting anything.
    """
    found = matching_paths(spark, f"{folder.rstrip('/')}/version=*/{last_table}/_SUCCESS")
    done = sorted(p.getParent().getParent().toString() for p in found)
    return done[-1] if done else None
