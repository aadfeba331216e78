"""Session construction and the shared work folder.

Jobs that must leave files behind (output folders, stored tables, models,
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so it
survives the loss of any one of them.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None,
    app_name: str = "corvid",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    The web UI stays off; timestamps are read and printed in UTC so that
    results do not depend on the host's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_arrow_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand rows to Python in batches of about ``size``, for jobs on whole texts.

    By default a batch holds up to 64 MB, which each task keeps several times over
    outside the heap.  A limit that the session already sets stays.
    """
    if ARROW_BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(ARROW_BATCH_CONF, size)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without either gets a fresh temporary folder, which is then
    also set as its checkpoint folder; a cluster session without one is an
    error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="corvid-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/corvid/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to use."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = shared_root(spark)
    path = f"{root}/corvid-checkpoints"
    sc.setCheckpointDir(path)
    return path
