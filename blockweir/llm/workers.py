"""Helpers for running Python on executors: distributing the library and limiting Arrow batch size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

import blockweir
from blockweir.session import ARROW_BATCH_BYTES
from blockweir.sources.files import Folder
from blockweir.sources.scratch import application_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "blockweir-workers.zip"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str | pa.DataType
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. ``return_type`` is a SQL type string or an Arrow type.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each use of its result.
    """
    prepare_workers(spark)
    return arrow_udf(
        lambda *arrays: func(*arrays), _to_spark_type(return_type)
    ).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | pa.StructType,
) -> DataFrame:
    """Apply ``func`` to each partition of ``df`` as an iterator of Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, _to_spark_type(schema))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to the executors once per SparkContext.

    An existing Arrow batch size limit, such as the one set by ``build_session``, is preserved. Otherwise the
    ``build_session`` limit is applied, because Spark's default uses hundreds of megabytes more executor memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(ARROW_BATCH_BYTES))
    if spark.sparkContext not in _prepared_contexts:
        folder = Folder(spark, application_folder(spark))
        if not folder.has(_ARCHIVE_NAME):
            folder.publish_bytes(_ARCHIVE_NAME, _zip_library())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
        _prepared_contexts.add(spark.sparkContext)


def _to_spark_type(data_type: str | pa.DataType) -> str | DataType:
    return data_type if isinstance(data_type, str) else from_arrow_type(data_type)


def _zip_library() -> bytes:
    package_dir = Path(blockweir.__file__).parent
    if zipfile.is_zipfile(package_dir.parent):
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
