"""Small file-system helpers over Hadoop's FileSystem API.

They touch metadata only (existence, listing, creation), so they work the
same on a local disk, HDFS or an object store, and no data passes through
the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A local-mode session without one gets a fresh folder under the system
    temporary directory; a cluster session without one is refused, since a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        import tempfile

        root = tempfile.mkdtemp(prefix="snapload-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared root for one run."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path


def drop_intermediate(spark: SparkSession, folder: str, *names: str) -> None:
    """Remove intermediate tables of a ``run_folder`` that no later step of the same run reads."""
    for name in names:
        fs, p = _fs_path(spark, f"{folder}/{name}")
        fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, bytes, modification time in milliseconds) of the files directly under ``path``.

    A folder whose name ends in ``.gz`` is a file in parts and counts as one file.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        (st.getPath().getName(), st.getLen() if st.isFile() else fs.getContentSummary(st.getPath()).getLength(),
         st.getModificationTime())
        for st in fs.listStatus(p) if st.isFile() or st.getPath().getName().endswith(".gz"))
