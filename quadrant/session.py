"""Session helpers: a configured session and a shared scratch area.

Library jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent and
the session runs in local mode do we fall back to a fresh local folder, which
is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "quadrant",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext). If neither is set and the master is local, a fresh local
    folder is created and registered; on a cluster a missing setting is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running iterative jobs")
        root = tempfile.mkdtemp(prefix="quadrant-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quadrant-{name}-{uuid.uuid4().hex[:12]}"


def session_of_parts(spark: SparkSession, parts: int) -> SparkSession:
    """A session whose shuffles have ``parts`` parts, neither more nor fewer. It is for
    jobs that know how much their tasks will hold, where Spark sees only bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    return it read back, which cuts its lineage. The table stays there; a job's
    passing tables belong to an ``IntermediateTables``.

    A written table costs one job (a reliable ``checkpoint()`` runs the final
    stage twice), is compressed and columnar, and gives the optimizer exact
    sizes. Recomputation after a lost executor starts from it.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class IntermediateTables:
    """The passing tables of one job, deleted when the job's block ends.

    ``cut`` writes such a table, ``keep`` the job's result, which stays. Each
    job has its own object, so jobs can run side by side in one session. Only
    folders that this object made are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.created: list[str] = []
        self.named: list[str] = []

    def __enter__(self) -> "IntermediateTables":
        return self

    def cut(self, df: DataFrame) -> DataFrame:
        """``cut_lineage`` for a table that the job needs only while it runs."""
        return self.cut_observed(df, {})[0]

    def cut_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """``cut`` that also returns the number of rows, counted while writing."""
        table, stats = self.cut_observed(df, {"n": F.count(F.lit(1))})
        return table, int(stats["n"])

    def cut_observed(self, df: DataFrame, metrics: dict) -> tuple[DataFrame, dict]:
        """``cut`` that also evaluates aggregate ``metrics`` (name to column)
        over the rows while they are written, with no extra job."""
        path = scratch_path(self.spark, "step")
        self.created.append(path)
        seen = Observation()
        if metrics:
            df = df.observe(seen, *[col.alias(name) for name, col in metrics.items()])
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path), dict(seen.get) if metrics else {}

    def cut_by(self, df: DataFrame, *keys: str) -> DataFrame:
        """``cut`` into buckets of ``keys``. Joins on them don't move the table's
        rows again, however often they are repeated."""
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path, name = scratch_path(self.spark, "step"), f"step_{uuid.uuid4().hex}"
        self.created.append(path)
        self.named.append(name)
        (df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys).option("path", path)
         .format("parquet").saveAsTable(name))
        return self.spark.table(name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the job's result table, which outlives the block."""
        return cut_lineage(df)

    def __exit__(self, *exc) -> None:
        for name in self.named:
            self.spark.sql(f"DROP TABLE {name}")
        self.drop_oldest(0)

    def drop_oldest(self, keep: int) -> None:
        """Delete the passing tables made so far but the last ``keep``."""
        conf = self.spark._jsc.hadoopConfiguration()
        while len(self.created) > keep:
            jpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.created.pop(0))
            jpath.getFileSystem(conf).delete(jpath, True)
