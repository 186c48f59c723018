"""Small general-purpose expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, date_from_unix_date, lit, pmod, when

SECONDS_PER_DAY = 86_400


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert a Unix timestamp to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def parse_bool(column: Column) -> Column:
    """Parse the strings ``true`` and ``false`` as booleans; any other value becomes null."""
    return when(column == "true", True).when(column == "false", False)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it collides with no column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
