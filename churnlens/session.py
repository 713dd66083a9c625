"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: AQE re-plans joins and shuffles at run time
# (broadcasting small per-group summaries, splitting skewed partitions), and
# UTC keeps calendar dates of timestamps stable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints written to cut lineage are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Only applied when this module starts the JVM (local sessions); a cluster's
# own settings win.
LOCAL_CONF = {
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "churnlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            for key, value in LOCAL_CONF.items():
                builder = builder.config(key, value)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is; if
    the context has no checkpoint folder yet it is taken from that setting. Only a
    single-machine session without one gets a local folder (as in tests).
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = fallback_root or tempfile.mkdtemp(prefix="churnlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def checkpoint(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for job outputs."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_master() -> str:
    cpus = os.environ.get("CHURNLENS_CPUS")
    return f"local[{cpus}]" if cpus else "local[*]"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a single-machine session.

    Cluster deployments ship the package with ``--py-files`` or install it on the
    nodes; a local session started from another working directory would not see
    it, so a zip of the package is added with ``addPyFile`` once per application.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIPPING:  # models are fitted side by side
        if app in _SHIPPED or not sc.master.startswith("local"):
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        out = os.path.join(tempfile.mkdtemp(prefix="churnlens-pyfiles-"), "churnlens.zip")
        with zipfile.ZipFile(out, "w") as zf:
            for folder, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(out)
        _SHIPPED.add(app)
