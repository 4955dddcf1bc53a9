"""Session settings and the shared work folder.

Derived tables (the shredded node table, job outputs, stream checkpoints)
are written under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; only a local session
without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_WORK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the extraction plans assume.

    UTC session time zone (all capture and log times are UTC), AQE with
    partition coalescing and skew-join splitting, bounded Arrow batches for
    large HTML bodies (the parquet reader's batch is kept small too, since a
    batch of page bodies is megabytes per row group column), stream state on
    disk, and the Spark UI off.  ``driver_memory`` only takes effect when the session starts the
    JVM (local mode).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.parquet.columnarReaderBatchSize", "512")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 128) -> Iterator[None]:
    """Read tables and feed Python in batches of ``rows`` at most, for rows as large as pages.

    Jobs that start inside read that way, whatever the session is set to; its
    settings are as before afterwards.
    """
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in before.items():
            spark.conf.set(name, min(int(value), rows) if int(value) > 0 else rows)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for derived tables: ``spark.checkpoint.dir``.

    When the setting is unset on a local session a fresh private folder is
    created and remembered for the application; a cluster session without the
    setting is an error, since a machine-local folder would not be seen by
    the executors.
    """
    sc = spark.sparkContext
    value = (spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_WORK.get(sc.applicationId)
             or sc.getCheckpointDir())
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster session")
        # The setting is fixed once the context runs; remember the folder
        # chosen for this application instead.
        value = tempfile.mkdtemp(prefix="shoplens-")
        _LOCAL_WORK[sc.applicationId] = value
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of ``name``.

    Nothing is created here: Spark's writers make the folder on whatever file
    system the work folder lives on.
    """
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application.

    Workers started without the package on their path (a driver run from a
    checkout) get a zip of it through ``addPyFile``, which uploads the
    driver's file to every executor and needs it until the application ends.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="shoplens-"), "shoplens"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
