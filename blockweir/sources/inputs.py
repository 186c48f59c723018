"""Read input tables with their declared schemas."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from blockweir.errors import SchemaDriftError
from blockweir.sources.files import Folder
from blockweir.sources.schemas import SCHEMAS

# Limits the micro-batch size when a stream starts with a large backlog.
FILES_PER_BATCH = 1000

# Cache of passed schema checks. The key includes the modification time, so unchanged tables are not revalidated.
_validated_inputs: set[tuple[str, int, bool]] = set()

# This value cannot occur in any event column, as a number or as a string.
_MISSING_COLUMN_SENTINEL = -(2**31)
_FILTER_COLUMNS = ("block_number", "event_name")


def read_input(
    spark: SparkSession, folder: str, name: str, check_every_file: bool = False
) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``, which may be a single file or a folder of files.

    Spark silently reads a missing column as nulls, so one file is first checked for the declared columns;
    extra columns are ignored. With ``check_every_file``, any schema mismatch in any file raises an error.
    """
    path = f"{folder}/{name}.parquet"
    schema = SCHEMAS[name]
    cache_key = (
        path,
        Folder(spark, folder).modified_at(f"{name}.parquet"),
        check_every_file,
    )
    if cache_key not in _validated_inputs:
        file_schema = _infer_file_schema(spark, path, merged=check_every_file) or schema
        validate_schema(
            path,
            [
                field
                for field in file_schema
                if check_every_file or field.name in schema.names
            ],
            schema,
        )
        _validated_inputs.add(cache_key)
    df = (
        _scan_with_column_checks(spark, path, schema)
        if check_every_file
        else spark.read.schema(schema).parquet(path)
    )
    return df.selectExpr(*schema.names)


def read_input_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` using the declared schema of table ``name``."""
    return read_parquet_stream(spark, path, SCHEMAS[name], files_per_batch)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream. By default, each micro-batch includes all new files."""
    # By default, Spark skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts folders and globs, so express a single file as a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
    )


def refresh_files(df: DataFrame) -> None:
    """Refresh the file listing of ``df`` so that all derived plans, including running streams, see new files."""
    view_name = f"blockweir_{uuid4().hex}"
    catalog = df.sparkSession.catalog
    df.createTempView(view_name)
    try:
        catalog.refreshTable(view_name)
    finally:
        catalog.dropTempView(view_name)


def validate_schema(
    source_name: str, actual_fields: Iterable[StructField], expected_schema: StructType
) -> None:
    """Raise ``SchemaDriftError`` on missing columns, extra columns or type mismatches. Column order is ignored."""
    actual, expected = (
        {field.simpleString() for field in schema}
        for schema in (actual_fields, expected_schema)
    )
    if actual != expected:
        raise SchemaDriftError(
            f"{source_name} has drifted: it lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
        )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small configuration DataFrame embedded in the query plan, to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _scan_with_column_checks(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with a sentinel default that distinguishes missing columns from all-null columns.

    Most columns are validated lazily on access, so unused ones can still be pruned. Filter columns are
    validated in a separate filter instead, to preserve predicate pushdown.
    """
    defaults = {
        field.name: f"CAST({_MISSING_COLUMN_SENTINEL} AS {field.dataType.simpleString()})"
        for field in schema
    }
    read_fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": defaults[f.name]})
        for f in schema
    ]
    df = spark.read.schema(StructType(read_fields)).parquet(path)
    columns = []
    for name, default in defaults.items():
        error_expr = (
            f"raise_error(_metadata.file_path || ' has drifted: it lacks {name}')"
        )
        if name in _FILTER_COLUMNS:
            df = df.where(f"if({name} = {default}, {error_expr}, true)")
        value_expr = (
            name
            if name in _FILTER_COLUMNS
            else f"if({name} = {default}, {error_expr}, {name})"
        )
        # Replace the metadata so that the sentinel default does not leak into downstream writes.
        columns.append(expr(value_expr).alias(name, metadata={"checked": True}))
    return df.select(*columns)


def _infer_file_schema(
    spark: SparkSession, path: str, merged: bool
) -> StructType | None:
    """Infer the schema of the files without partition discovery. Return None if there are no files yet."""
    try:
        return (
            spark.read.options(recursiveFileLookup=True, mergeSchema=merged)
            .parquet(path)
            .schema
        )
    except (PySparkException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            raise SchemaDriftError(
                f"{path} has drifted: its files disagree on a column's type"
            ) from error
        raise
