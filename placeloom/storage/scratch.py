"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placeloom.storage.files import ManagedFolder

# Set this to false if the session is not allowed to create catalog tables.
BUCKETED_STAGES = "spark.placeloom.bucketedStages"

_SCOPE = "placeloom.scratch"
_MIN_PARTITION_BYTES = 4 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="placeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{get_shared_folder(spark)}/placeloom/{label}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a shared temporary folder, deleted when its `scratch_scope` ends or, without one, at application exit."""
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE):
        return ManagedFolder(spark, scope_path, label)
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/placeloom", label)
    folder.discard_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables staged in this scope by the current thread and the concurrent jobs it launched."""
    sc = spark.sparkContext
    folder = create_temporary_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE)
    sc.setLocalProperty(_SCOPE, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, outer_scope)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate lineage and avoid recomputing results used by several steps."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but write to Parquet and read the result back.

    The write is more expensive, but it enables column pruning and gives the optimizer accurate
    size statistics, which is worthwhile for wide tables and inside loops.
    """
    path = create_temporary_folder(rows.sparkSession, label).path
    rows.write.parquet(path, "append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def choose_partition_count(rows: DataFrame) -> int:
    """Size a shuffle that Spark cannot coalesce: `spark.sql.shuffle.partitions`, or fewer for small inputs."""
    spark = rows.sparkSession
    n_bytes = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_PARTITION_BYTES
    )
    return min(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def stage_bucketed(
    rows: DataFrame, label: str, keys: Sequence[str], distinct_on: Sequence[str] = ()
) -> DataFrame:
    """Like `stage_table`, but bucketed and sorted by `keys`, so that joins on them do not reshuffle these rows.

    The bucketing shuffle is also used to deduplicate on `keys` and `distinct_on`.
    Bucketing requires a catalog table, which is dropped as soon as the DataFrame is resolved.
    """
    spark = rows.sparkSession
    n_buckets = choose_partition_count(rows)
    deduplicated_df = rows.repartition(n_buckets, *keys).dropDuplicates(
        [*keys, *distinct_on]
    )
    if spark.conf.get(BUCKETED_STAGES, "true") != "true":
        return stage_table(deduplicated_df, label)
    folder = create_temporary_folder(spark, label)
    table_name = f"placeloom_stage_{uuid.uuid4().hex}"
    deduplicated_df.write.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
        table_name, "parquet", path=folder.path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
