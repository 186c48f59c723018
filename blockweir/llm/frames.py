"""Column expressions and DataFrame helpers that make the operators safe on arbitrary input tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from blockweir.functions.basics import unique_column_name

_MAX_LONG = 2**63 - 1


def text_or_empty(column: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build the key that identifies and sorts a document: its integer id (nulls last), then a hash of its text.

    Rows are the same document only if both fields match. A shared id alone is not enough.
    """
    return struct(
        coalesce(col(id_column).cast("long"), lit(_MAX_LONG)).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names.

    The struct passes through a generator (``explode``), so it is evaluated once per row regardless of how
    many filters and projections use its fields.
    """
    tmp_col = unique_column_name("_fields", df)
    df = df.withColumn(tmp_col, explode(array(struct_expr)))
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def bounded_sample(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected and ordered by a hash of ``key_columns``."""
    sample_key = shiftrightunsigned(xxhash64(*key_columns), 11) / 2**53
    # Pre-filter so that each partition does not send ``max_rows`` rows to the final sort.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
