"""Session configuration and the shared directory where jobs store intermediate tables."""

import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickloom.sources.filesystem import HadoopPath

SHARED_DIR_KEY = "spark.checkpoint.dir"
# Config key and default: target row count for tasks that must hold all their rows in memory.
ROWS_PER_TASK = ("spark.clickloom.rowsPerTask", "250000")
# Spark config key and default: max partition count at which a shuffle writes directly to files.
_BYPASS_MERGE_THRESHOLD = ("spark.shuffle.sort.bypassMergeThreshold", "200")

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder tuned for the jobs. Any other session also works.

    Cluster settings are left to the caller. DataFrame debugging is disabled because capturing the
    Python call site of every column expression takes about a third of a small micro-batch's time.
    """
    builder = SparkSession.builder.appName(name)
    return builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_concurrent_tasks(spark: SparkSession) -> int:
    """Return the number of shuffle partitions that can be processed concurrently."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return enough tasks to use the cores and limit each task to about `ROWS_PER_TASK` rows."""
    return max(
        get_max_concurrent_tasks(spark),
        math.ceil(rows / int(spark.conf.get(*ROWS_PER_TASK))),
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count`.

    Spark never exceeds the configured shuffle partition count, and it coalesces partitions by
    compressed size, which is a fraction of the memory the rows need in a hash table or a sort.
    """
    spark = rows.sparkSession
    if row_count <= int(spark.conf.get(*ROWS_PER_TASK)):
        return rows.repartition(*keys)
    return rows.repartition(estimate_num_tasks(spark, row_count), *keys)


def get_repartition_settings(
    spark: SparkSession, row_count: int, scanned: int
) -> dict[str, object]:
    """Return settings that size every stage of a job as `repartition_by_row_count` would.

    The job is expected to select about `row_count` out of `scanned` rows. Spark reads these
    settings at execution time, so they must still be active when the job runs.
    """
    settings = {
        "spark.sql.shuffle.partitions": estimate_num_tasks(spark, row_count),
        "spark.sql.files.minPartitionNum": estimate_num_tasks(spark, scanned),
    }
    if row_count <= int(spark.conf.get(*ROWS_PER_TASK)):
        return settings
    return settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def limit_scan_size(result_df: DataFrame, row_count: int) -> DataFrame:
    """Limit scan task size in a plan that uses `repartition_by_row_count` on `row_count` rows.

    A map task that writes to many shuffle partitions buffers all its input, and a split of
    compressed files has millions of rows. Splits are sized at execution time, so such a plan is
    materialized here.
    """
    spark = result_df.sparkSession
    num_tasks = estimate_num_tasks(spark, row_count)
    bypass_threshold = int(spark.conf.get(*_BYPASS_MERGE_THRESHOLD))
    if num_tasks <= max(bypass_threshold, spark.sparkContext.defaultParallelism):
        return result_df
    with configured(spark, {"spark.sql.files.minPartitionNum": num_tasks}):
        return materialize(result_df)


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings to list files with one task per core instead of the default one per path."""
    num_tasks = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(f"set {SHARED_DIR_KEY} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    return f"{_scratch_scope.get() or _get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        HadoopPath(spark, scope_dir).delete()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that lack it."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    # Executors added later also fetch this file, so store it outside any scratch scope.
    zip_path = (
        HadoopPath(spark, _get_application_dir(spark))
        / f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _shipped_app_ids.add(app_id)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_with_metrics(
    rows: DataFrame, path: str, metrics: dict
) -> tuple[DataFrame, dict]:
    if not metrics:
        return _store(rows, path), {}
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return _store(observed_df, path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, truncating their lineage.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size statistics.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return aggregate metrics observed during the write."""
    return _store_with_metrics(
        rows, new_scratch_path(rows.sparkSession, "step"), metrics
    )


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _store(build(), path)


class IterationState:
    """Materialized state of an iterative job. At most two iterations are stored at a time."""

    def __init__(self) -> None:
        self._latest: HadoopPath | None = None

    def advance(
        self, state_df: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `materialize_with_metrics`, but also delete the previous iteration's state."""
        with self._next_folder(state_df.sparkSession) as path:
            return _store_with_metrics(state_df, path, metrics)

    def advance_alone(
        self, spark: SparkSession, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like `materialize_and_cleanup`, but also delete the previous iteration's state."""
        with self._next_folder(spark) as path, scratch_scope(spark):
            return _store(build(), path)

    @contextmanager
    def _next_folder(self, spark: SparkSession) -> Iterator[str]:
        path = HadoopPath(spark, new_scratch_path(spark, "pass"))
        yield str(path)
        if self._latest is not None:
            self._latest.delete()
        self._latest = path


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for several actions. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
