"""Where jobs put the tables they write.

Jobs write into the shared folder named by the session setting
``spark.checkpoint.dir``, so that every executor sees the same files and a
lost executor does not lose a written table. Each job run takes a new
sub-folder, so a run never overwrites another run's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    the setting gets a new temporary folder; a cluster session without it is
    an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="murmur-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/murmur/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``murmur`` importable in Python workers of a local session.

    Python UDFs import this package on the workers. On a cluster the package
    is installed on the executors or passed with ``--py-files``; a local
    session gets a zip of the package through ``addPyFile`` once per
    application.
    """
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local") or sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    import murmur

    pkg_dir = os.path.dirname(os.path.abspath(murmur.__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="murmur-code-"), "murmur.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)
