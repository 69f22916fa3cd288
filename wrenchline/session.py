"""Session settings and the shared work folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions
# (one service center holds a large share of visits).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Start from many shuffle partitions and let AQE merge them to ~128 MB each,
    # so one setting suits both small and very large inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wrenchline", **conf: str) -> SparkSession:
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). When neither is set, a local session uses a folder
    under the SQL warehouse; a cluster must name one, since executors share no disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wrenchline_work"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    For rows that several results need: they are computed once, take no executor memory
    and outlive lost executors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions_for(shuffled_bytes: int, cores: int, least: int = 128 * 1024 ** 2,
                           most: int = 1024 ** 3) -> int:
    """Initial shuffle partitions for ``shuffled_bytes`` on ``cores``.

    About one partition per ``least`` bytes while that gives at most twenty waves of tasks;
    beyond it partitions grow, up to ``most`` bytes, since every further one adds a block to
    each map task's output. At 100 TB on 4,000 cores that is about 93,000.
    """
    fine, coarse = -(-int(shuffled_bytes) // least), -(-int(shuffled_bytes) // most)
    return max(cores, coarse, min(fine, 20 * cores))


def cluster_conf(shuffled_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a cluster run whose largest shuffle moves ``shuffled_bytes`` (pass to ``build_session``)."""
    n = str(shuffle_partitions_for(shuffled_bytes, cores))
    return {"spark.sql.shuffle.partitions": n, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n}


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Functions that run in workers import it there; Spark's own file service takes it to
    every executor, also to those that join later.
    """
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
