"""Session construction and shared settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew-join
# splitting, and the RocksDB state store that the keyed stream processors need.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Remove a DataFrame's reliable checkpoint files once it is unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults applied.

    ``master`` is left to the launcher when ``None`` (as on a cluster).
    Settings in ``conf`` override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # Settings that can change on a running session.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Instants are parsed and formatted in UTC throughout the package."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    Reads ``spark.checkpoint.dir`` from the session.  On a cluster the setting
    is required.  Only in local mode, when it is unset (as in tests), is a
    fresh temporary folder created and recorded in the session, so later
    calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        import tempfile
        root = tempfile.mkdtemp(prefix="eventide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A new, unique checkpoint folder for a streaming query called ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Stateful stream processors run in Python workers, which import the
    package.  When it is not installed on the workers (as with a source
    checkout), it is zipped once per application, added with ``addPyFile``
    (the programmatic form of ``--py-files``) and put on the workers'
    ``PYTHONPATH``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import tempfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # A remote shared folder: build the archive on the driver for addPyFile
        # to upload.
        staging = tempfile.mkdtemp(prefix="eventide-pkg-")
    else:
        staging = os.path.join(root.removeprefix("file:"), f"pyfiles-{app}")
        os.makedirs(staging, exist_ok=True)
    archive = shutil.make_archive(os.path.join(staging, "eventide"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    # Workers that start outside a task (as the stateful processors' set-up
    # worker does) take their path from the context's worker environment.
    paths = [archive] + [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    _SHIPPED.add(app)
