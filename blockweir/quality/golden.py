"""Write golden snapshots and diff later results against them."""

from pyspark.sql import DataFrame

from blockweir.operators.combine import row_diff


def write_golden_rows(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines to ``path``, which must not already exist."""
    df.write.json(path, ignoreNullFields=False)


def diff_with_golden(df: DataFrame, path: str) -> DataFrame:
    """Return the ``missing`` and ``unexpected`` rows of ``df``; a changed row produces one of each.

    ``path`` is a directory written by ``write_golden_rows``, or a manually maintained ``.json`` array of rows.
    """
    reader = df.sparkSession.read.schema(df.schema)
    return row_diff(
        df, reader.json(path, mode="FAILFAST", multiLine=path.endswith(".json"))
    )
