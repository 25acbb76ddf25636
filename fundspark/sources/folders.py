"""Hadoop file system helpers and shared scratch storage for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_shared_folder_lock = threading.Lock()
_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The application's space under `spark.checkpoint.dir`. Only a local session may lack that."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_local_folder(sc.master))
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="fundspark-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new scratch path under the shared folder."""
    return str(out_dir) if out_dir else new_work_folder(spark)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the copy
    is columnar and has size statistics, which enables pruning and better join planning downstream.
    It is written to a dedicated folder that is deleted when the application, or the enclosing
    `temporary_work` block, exits.
    """
    spark = df.sparkSession
    path = new_work_folder(spark)
    df.write.parquet(path, compression=compression)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if cleanups := _cleanups.get():
        cleanups.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_work() -> Iterator[None]:
    """On exit, delete the data this thread materialized inside the block, e.g. for one batch."""
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def materialize_for_training(df: DataFrame) -> DataFrame:
    """Rebalance and materialize `df`, sizing files for the result and not its much larger input.

    Training scans the data many times and would pay the small-file overhead on every pass.
    """
    return materialize(df.hint("rebalance"))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the `<parent>/<prefix><n>` folders in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(
        int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
    )


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal that a step is complete."""
    write_text_file(spark, path, "")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
