"""Session defaults and the shared storage location that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from pyspark.ml.util import JavaMLWritable

# Settings every job relies on: UTC for all timestamp rendering and parsing,
# adaptive execution to coalesce small shuffles and split skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "flowyard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without either gets a fresh temporary folder;
    on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="flowyard-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/flowyard/{job}/{uuid.uuid4().hex}"


def store_model(spark: SparkSession, model: JavaMLWritable, job: str) -> JavaMLWritable:
    """A fitted model written to the shared work folder and read back.

    It comes back without the summary of its training.  That summary holds the
    session, which can't be sent to tasks once counters were observed in it.
    """
    path = fresh_path(spark, job)
    model.save(path)
    return type(model).load(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets session options for a block and puts the old values back after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
