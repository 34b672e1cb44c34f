"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.files import Files

_scratch_roots: dict[str, str] = {}
_scratch_roots_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _scratch_roots_lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = Files(spark).create_temporary_folder(
                get_checkpoint_dir(spark)
            )
        return _scratch_roots[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing `scratch_scope`, or else the application, ends."""
    return f"{_current_scope.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit, so they do not accumulate across streaming micro-batches."""
    with Files(spark).working_folder(_get_app_scratch_dir(spark)) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics, so a later join broadcasts the data only if it is small, and can split skewed partitions otherwise.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
