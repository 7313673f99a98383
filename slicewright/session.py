"""Spark session helpers and the shared work folder.

Jobs that write (targets, staging, outcome tables, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared by all executors; on a local session without the
setting a fresh temporary folder is created and registered instead.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for a production session: adaptive execution re-plans joins and
# shuffles at run time (broadcast when a side turns out small, split skewed
# partitions, coalesce small ones); the Spark UI stays off for batch jobs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "slicewright",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging and run outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session may fall back to a new temporary folder; a cluster
    session without the setting is an error, because a machine-local folder is
    not visible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="slicewright-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/slicewright/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def tagged_jobs(spark: SparkSession, label: str, time_limit: float | None = None) -> Iterator[str]:
    """Tag all Spark jobs that this thread starts, and stop them after ``time_limit`` seconds.

    The tag starts with ``label``, so that one piece of work can be told from others that run
    at the same time, and cancelled alone.  Work that was stopped raises ``TimeoutError``.
    """
    context, done, late = spark.sparkContext, threading.Event(), threading.Event()
    tag = f"{label.replace(',', ' ')}-{uuid.uuid4().hex[:12]}"

    def watch() -> None:
        wait = time_limit
        while not done.wait(wait):
            late.set()
            context.cancelJobsWithTag(tag)
            wait = 1  # the work may start further jobs before it sees the failure

    context.addJobTag(tag)
    if time_limit is not None:
        threading.Thread(target=watch, daemon=True).start()
    try:
        yield tag
    except Exception as problem:
        if late.is_set():
            raise TimeoutError(f"stopped after {time_limit:g} seconds") from problem
        raise
    finally:
        done.set()
        context.removeJobTag(tag)
