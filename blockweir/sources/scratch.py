"""Scratch storage for intermediate tables, kept in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blockweir.errors import ConfigurationError
from blockweir.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Stack of active scratch scope folders, innermost last.
_scopes: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blockweir-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/blockweir-{spark.sparkContext.applicationId}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for data that must outlive the call, such as the files backing a returned DataFrame."""
    return f"{_working_folder(spark)}/{label}-{uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder that is deleted on exit."""
    return Folder(spark, _working_folder(spark)).temporary_child(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that the application wrote inside the ``with`` block.

    This prevents a long-running session from filling the shared folder. DataFrames created inside the scope
    must not be used after it exits.
    """
    with scratch_folder(spark, "scope") as folder:
        _scopes.append(folder)
        try:
            yield
        finally:
            _scopes.remove(folder)


def materialized(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and read the result back.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the result in a join
    exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _working_folder(spark: SparkSession) -> str:
    return _scopes[-1] if _scopes else application_folder(spark)
