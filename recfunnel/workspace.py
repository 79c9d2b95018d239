"""Session utilities for shared scratch storage that survives executor loss, checkpointing and parallelism."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Below this many narrow rows per core, an iteration is too short to justify the overhead of a second task.
ROWS_PER_ITERATIVE_TASK = 1 << 20

# The thread-local property that holds the active ``passing_pins`` scope id, and the paths written in each open scope.
_CHECKPOINT_SCOPE_PROPERTY = "recfunnel.pinBlock"
_scoped_checkpoint_paths: dict[str, list[str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If it is unset, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="recfunnel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, logging it so that the output can be found later."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("Using %s", path)
    return path


def new_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory. Inside ``passing_pins``, it is deleted when the scope exits."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (
        scope_id := spark.sparkContext.getLocalProperty(_CHECKPOINT_SCOPE_PROPERTY)
    ) in _scoped_checkpoint_paths:
        _scoped_checkpoint_paths[scope_id].append(path)
    return path


def pin(frame: DataFrame, lasting: bool = False) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory. Later reads see the same rows in the same partitions.

    Inside ``passing_pins``, the checkpoint files are deleted when the scope exits unless ``lasting`` is set.
    """
    get_shared_dir(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if (
        not lasting
        and (
            scope_id := frame.sparkSession.sparkContext.getLocalProperty(
                _CHECKPOINT_SCOPE_PROPERTY
            )
        )
        in _scoped_checkpoint_paths
    ):
        _scoped_checkpoint_paths[scope_id].append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed


def checkpoint_partitioned_by(frame: DataFrame, column: str) -> DataFrame:
    """Materialize ``frame`` like ``pin``, but partitioned by ``column`` so that filters on it prune partitions."""
    spark = frame.sparkSession
    path = new_scoped_path(spark, f"by-{column}")
    frame.write.option("parquet.enable.dictionary", False).partitionBy(column).parquet(
        path
    )
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def passing_pins() -> Iterator[None]:
    """Open a checkpoint scope that, on exit, deletes only the checkpoints and scoped paths created inside it."""
    sc = SparkContext.getOrCreate()
    scope_id = uuid.uuid4().hex
    outer_scope_id, _scoped_checkpoint_paths[scope_id] = (
        sc.getLocalProperty(_CHECKPOINT_SCOPE_PROPERTY),
        [],
    )
    sc.setLocalProperty(_CHECKPOINT_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_CHECKPOINT_SCOPE_PROPERTY, outer_scope_id)
        _delete_paths(sc, _scoped_checkpoint_paths.pop(scope_id))


@contextmanager
def replacing_pins() -> Iterator[None]:
    """Run a block inside ``passing_pins`` and, if it succeeds, delete everything that the scope wrote before it."""
    sc = SparkContext.getOrCreate()
    scope_paths = _scoped_checkpoint_paths[
        sc.getLocalProperty(_CHECKPOINT_SCOPE_PROPERTY)
    ]
    previous_count = len(scope_paths)
    yield
    _delete_paths(sc, scope_paths[:previous_count])
    del scope_paths[:previous_count]


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage: one per core, and on a cluster at least the shuffle partition count."""
    return max(
        get_core_count(spark), 0 if _is_local(spark) else get_shuffle_partitions(spark)
    )


def get_iterative_task_count(df: DataFrame) -> int:
    """Return the task count for iterating over the narrow rows of ``df``: one per core, scaling up with row count.

    Each task returns a result on every iteration, so a high shuffle partition setting alone must not add tasks.
    """
    cores = get_core_count(df.sparkSession)
    max_tasks = get_task_count(df.sparkSession)
    return (
        min(max_tasks, cores * (1 + df.count() // (cores * ROWS_PER_ITERATIVE_TASK)))
        if max_tasks > cores
        else cores
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about 4 MB, unless the session already sets a limit.

    With Spark's 64 MB default, the JVM and each Python worker hold several copies of far more data than a kernel needs.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4000k")


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently to keep cores busy during low-parallelism stages, and return their results."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _delete_paths(sc: SparkContext, paths: list[str]) -> None:
    for hadoop_path in map(sc._jvm.org.apache.hadoop.fs.Path, paths):
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
