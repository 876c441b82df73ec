"""Spark session defaults and helpers to persist intermediate results across executor loss."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Hex IDs dominate table size. Zstd halves them, while Snappy does not compress them.
# Higher zstd levels waste time searching for repeated sequences that the IDs do not contain.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Tuning only; these settings do not affect results.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Facts compress to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # A small shuffle partition of spans can still explode into many rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs share most stages, but generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Data can arrive arbitrarily late, so streaming state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_open_writes: Counter[SparkSession] = Counter()
_open_writes_lock = Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by ``config``."""
    builder = SparkSession.builder.appName("factvintage")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, accessible to all executors.

    ``spark.checkpoint.dir`` may be left unset only in local mode or if the SparkContext already
    has a checkpoint directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="factvintage-")
        _remove_at_exit(spark, shared_dir)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    scratch_dir = (
        f"{get_shared_folder(spark).rstrip('/')}/factvintage-{uuid.uuid4().hex}"
    )
    _remove_at_exit(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputing them on each read."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def set_aside(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet files that are kept until application exit.

    A ``materialize`` checkpoint stores full, uncompressed rows. Parquet is much smaller and
    supports column pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with releasing_shuffles(spark):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context finishes.

    Otherwise they remain until garbage collection, so they accumulate in jobs with many writes.
    Contexts may overlap across threads. If the session already sets the cleanup option
    explicitly, its value is preserved.
    """
    with _open_writes_lock:
        owns_setting = (
            spark in _open_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _open_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _open_writes_lock:
                _open_writes[spark] -= 1
                if not _open_writes[spark]:
                    del _open_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` of a location on any storage Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    file_system, path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
