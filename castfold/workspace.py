"""Scratch locations for materialized intermediates.

Intermediate tables are written under the shared folder the cluster names in
``spark.checkpoint.dir``, never to a machine-local temporary folder, so they survive the loss
of an executor. Each call gets a fresh, uniquely named sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Of stored tables: texts take a third less room than with Spark's default.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/castfold/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return the stored copy.

    Cuts the lineage: later actions read the stored rows instead of recomputing
    non-deterministic steps (sampled range bounds, shuffle order, external requests).
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``castfold`` importable in Python workers that run its data source classes.

    On a cluster the package is normally installed on every executor (or passed with
    ``--py-files``); this covers sessions where it is only on the driver's path, by zipping
    the package into the checkpoint folder and adding it with ``addPyFile``. Only done when
    the checkpoint folder is on a file system the driver can write with plain file I/O.
    """
    import os
    import shutil

    import castfold

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = checkpoint_root(spark)
    local = root[5:] if root.startswith("file:") else root
    if "://" in local:
        return
    target = os.path.join(local, "castfold", f"package-{uuid.uuid4().hex}")
    pkg_dir = os.path.dirname(os.path.abspath(castfold.__file__))
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="castfold")
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
