"""Session-level settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. A local session without the
    setting gets a fresh temporary folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="deedframe-")
    spark.conf.set(CHECKPOINT_DIR, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`shared_dir`."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/deedframe/{name}-{uuid.uuid4().hex[:12]}"


def kept_output_dir(spark: SparkSession, name: str, source: str) -> str:
    """Where the job ``name`` keeps its table of the input folder ``source``: the same path in every run."""
    return f"{shared_dir(spark)}/deedframe/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it is absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on the cluster's file system."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in the workers of this session.

    Jobs that run Python inside tasks (``mapInPandas``) pickle functions by
    reference, so each worker must import their package. The package folder
    is zipped on the driver and handed to ``addPyFile``, which distributes it
    to every executor; it is done once per session and package.
    """
    root = os.path.dirname(os.path.abspath(package.__file__))
    key = (spark.sparkContext.applicationId, root)
    if key in _SHIPPED:
        return
    name = os.path.basename(root)
    target = os.path.join(tempfile.mkdtemp(prefix="deedframe-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for file in files:
                if file.endswith(".py") or file.endswith(".sql"):
                    path = os.path.join(folder, file)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
