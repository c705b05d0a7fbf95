"""Scratch space for intermediate results, on shared storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cyclefloor.sources.filesystem import resolve_hadoop_path, make_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cyclefloor-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/cyclefloor-{label}-{uuid.uuid4().hex}"
    )


def create_working_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for files shared between tasks. It is deleted when the application exits."""
    folder = new_scratch_path(spark, label)
    uri = make_folder(spark, folder)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return uri


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage in iterative jobs, survives executor loss and gives downstream joins
    accurate size statistics. The scratch table is deleted when the application exits.
    """
    scratch_df, folder = _write_scratch(rows, label, partition_by)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return scratch_df


@contextmanager
def scratch_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on block exit so long-running jobs accumulate no files."""
    scratch_df, folder = _write_scratch(rows, label)
    try:
        yield scratch_df
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, folder)
        fs.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that none waits on another's stragglers.

    Returns their results in order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def release_freed_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap to return freed memory to the operating system.

    The C allocator retains memory used to compile many query plans, and it counts against the
    container's limit. Returns whether the JVM supports the command; if not, this is a no-op.
    """
    jvm = spark.sparkContext._jvm
    with suppress(Py4JError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments = jvm.java.util.ArrayList(
            [mbean_name, "systemTrimNativeHeap", None, None]
        )
        # Py4J cannot access the class of ``mbean_server``, so look up the method on its interface.
        interface = jvm.java.lang.Class.forName("javax.management.MBeanServer")
        invoke_method = next(
            method for method in interface.getMethods() if method.getName() == "invoke"
        )
        invoke_method.invoke(mbean_server, arguments.toArray())
        return True
    return False


def _write_scratch(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> tuple[DataFrame, str]:
    """Write ``rows`` to a new scratch folder and return the stored DataFrame and its path.

    The write fails if the folder exists, so cleanup only ever deletes folders created here.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, label)
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(folder, "errorifexists", partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder), folder


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes, rather than at garbage collection."""
    previous_value = spark.conf.get(FREE_SHUFFLES_SETTING)
    spark.conf.set(FREE_SHUFFLES_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES_SETTING, previous_value)
