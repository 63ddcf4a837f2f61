"""Where a run keeps its intermediate tables, and small file-system checks.

Iterative jobs cut their lineage by writing each step as a Parquet table into
the shared folder the cluster names in ``spark.checkpoint.dir`` (the session's
checkpoint directory). Only a session with a local master, where every task
runs on one machine, gets a temporary folder when none is set; on a cluster a
job that needs scratch space fails with a clear message instead.

Path checks go through Hadoop's ``FileSystem`` API on the JVM, so they work the
same for local, HDFS and object-store paths.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session running with a ``local`` master and no folder set gets a fresh
    temporary one (there every task shares the machine). On a cluster an unset
    folder is an error: scratch tables must live where every executor can read
    them.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint folder (not created)."""
    return f"{checkpoint_root(spark)}/linkrank-{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()
    )


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def require_absent(spark: SparkSession, path: str) -> None:
    """Jobs that save to a new folder refuse an existing one."""
    if path_exists(spark, path):
        raise FileExistsError(f"output location already exists: {path}")
