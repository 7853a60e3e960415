"""Session settings the jobs rely on, and where they keep their files."""

from __future__ import annotations

import datetime as _dt
import secrets
import tempfile

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.cinelake.lake.root"
# The JVM never compiles a method with more bytes of code than this; it interprets it, row by row.
COMPILED_METHOD_BYTES = 8000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and have long chains of rules run as compiled code.

    Rating times are stored as UTC wall times without a zone, and offset-aware
    input text is shifted to UTC; both are only right in a UTC session.
    Expressions capture the zone when they are analysed, so call this before
    building any DataFrame.

    Spark fuses the steps of a record contract into one method, which is too
    long for the JVM to compile. With the limit set here it runs such steps
    one after another instead, in less than half the time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without one (a single-machine run or a test)
    gets a private folder; on a cluster the setting is required, because a
    folder on one machine is invisible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="cinelake-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: ``spark.cinelake.lake.root`` or a folder beside the checkpoints."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cinelake-lake"


def new_run_id(now: _dt.datetime | None = None) -> tuple[str, _dt.datetime]:
    """A run id made of the UTC start time and a random suffix, and that start time."""
    started = now or _dt.datetime.now(_dt.timezone.utc)
    return started.strftime("%Y%m%dT%H%M%SZ") + "-" + secrets.token_hex(4), started


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the lake root for one self-contained job run."""
    run_id, _ = new_run_id()
    return f"{lake_root(spark)}/{purpose}/{run_id}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (the REST source, the file check of the
    tolerant scan) need it; a deployment that installs the package on every
    node does not, and the extra copy is harmless there.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cinelake-code-"), "cinelake.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, names in os.walk(package_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
