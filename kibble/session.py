"""Session-level helpers: the shared work folder and the run date.

Jobs that must cut lineage (dense ids) or store intermediate tables use the
folder the cluster names in ``spark.checkpoint.dir`` (or that was set with
``SparkContext.setCheckpointDir``).  It must be a shared, fault-tolerant file
system on a cluster; kibble never invents a machine-local folder there.  Only a
``local[...]`` session without a setting gets a fresh temporary folder, since
its one machine is the whole cluster.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no cluster to share with: its own temp folder serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kibble-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a shared folder before running kibble jobs."
    )


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/kibble-{label}-{uuid.uuid4().hex[:12]}"


def drop_work_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote to a path from ``work_path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_independent(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions from concurrent driver threads; results in input order.

    Spark schedules jobs submitted from several threads side by side, so many
    small jobs (one per mart, per dimension) overlap their latency instead of
    queueing one after another.  Any failure is raised after all have ended.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def resolve_as_of(as_of: _dt.date | str | None = None) -> _dt.date:
    """Resolve a run date once: a date, ISO text, or today when omitted."""
    if as_of is None:
        return _dt.date.today()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))
