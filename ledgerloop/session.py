"""Session settings and the shared work folder.

Jobs that write (landed batches, profiles, models, stream checkpoints) put their files under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on a file system every
executor can reach; it is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


# Settings every job here assumes. The method limit matches HotSpot's: a stage whose generated
# method is larger than 8000 bytes is never JIT-compiled, and the wide per-feature projections of
# the drift and validation jobs run many times slower as interpreted bytecode than split up.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
#: Spark's own method limit, where nobody has set another.
SPARK_METHOD_LIMIT = 65535


def keep_methods_compilable(spark: SparkSession) -> None:
    """Apply the method limit above to any session, unless it has a limit of its own."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(key)) == SPARK_METHOD_LIMIT:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings above on an existing session (for example on a cluster)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(app_name: str = "ledgerloop", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings every job here assumes: UTC, AQE and Arrow on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config(map=RECOMMENDED_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs that write need it set.

    Only a local-mode session without the setting gets a fresh folder of its own, so single-machine
    runs work out of the box; on a cluster the setting is required.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if path and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder every executor can reach")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloop-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a writing job."""
    return f"{shared_dir(spark)}/ledgerloop/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise a DataFrame to the shared checkpoint folder (reliable, survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
