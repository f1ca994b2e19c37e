"""Session settings and shared scratch locations.

Scratch data (checkpoints, warehouses built by one-off jobs) lives under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor and a
restarted driver can see it. Only a local-mode session without that setting gets a
fresh folder from the operating system's temporary area.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PUBLISHING = threading.Lock()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on the SparkContext."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerloom-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerloom/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once as Parquet in the shared folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors; readers take
    only the columns they need.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_path(path: str) -> str:
    """A path without the scheme and host that may stand before it, as in file:///data."""
    return re.sub(r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder, or [] when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def folder_bytes(spark: SparkSession, folders: Sequence[str]) -> int:
    """Bytes of all files under these folders."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(f) for f in folders]
    return sum(p.getFileSystem(conf).getContentSummary(p).getLength() for p in paths)


def publish(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to a path that must not exist yet; False if it does.

    The move is one step on file systems whose rename is atomic, such as HDFS, so of several
    writers that want the same path exactly one succeeds.
    """
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs
    here, there = fs.Path(source), fs.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    system = there.getFileSystem(conf)
    system.mkdirs(there.getParent())
    here, there = system.makeQualified(here), system.makeQualified(there)
    keep = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    with _PUBLISHING:  # a local disk checks and renames in two steps
        try:
            fs.FileContext.getFileContext(there.toUri(), conf).rename(here, there, keep)
        except Py4JJavaError as e:
            if "FileAlreadyExists" in e.java_exception.getClass().getName():
                return False
            raise
    return True


def publish_all(spark: SparkSession, source: str, target: str) -> None:
    """Move every folder in ``source`` into ``target``, where none may have the same name yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(path(target))
    for name in list_dir(spark, source):
        if not name.startswith(("_", ".")) and not system.rename(path(f"{source}/{name}"), path(f"{target}/{name}")):
            raise RuntimeError(f"{source}/{name} could not be moved into {target}")
