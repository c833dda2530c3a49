"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or stores put them in a fresh
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``). The
setting is read from the session; only a local session without it gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins and partition counts from runtime
# statistics and splits skewed shuffle partitions; timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


def create_session(master: str | None = None, app_name: str = "sensorlake", **conf: str) -> SparkSession:
    """Build (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from the session's ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder; a cluster session
    without it is an error, since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="sensorlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def version_name() -> str:
    """A sortable, unique folder name for one version of a dataset (UTC time, then a tag)."""
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def _versions(spark: SparkSession, root: str) -> Iterator[str]:
    """The complete ``version=<name>`` folders under ``root``, newest first by name.

    A folder without the mark that Spark leaves after a finished write is passed over.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    for name in sorted((n for n in names if n.startswith("version=")), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            yield f"{root.rstrip('/')}/{name}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under ``root``, or None."""
    return next(_versions(spark, root), None)


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """All complete versions under ``root``."""
    return list(_versions(spark, root))


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder; the first write creates it."""
    return f"{checkpoint_root(spark)}/sensorlake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str, compression: str | None = None, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh work folder and read it back.

    Cuts the lineage before global statistics are fitted and applied, so the upstream
    shuffles run once and a lost executor recomputes from the written table. ``compression``
    names a Parquet codec other than the session's. Rows of several MB each need ``rows_at_once``:
    no more of them are then held in memory together, neither to write nor to read them.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**options).parquet(f"{path}/data", compression=compression)
    return spark.read.schema(df.schema).parquet(f"{path}/data")
