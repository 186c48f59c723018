"""Event ordering and identifiers.

Events are ordered by *position*, the pair of block number and log index. Timestamps are never used
for ordering, because several blocks can have the same timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    struct,
    when,
)

POSITION = ("block_number", "log_index")
LOG_KEY = ("block_number", "block_hash", "log_index")
ZERO_ADDRESS = "0x" + "0" * 40

# Entity IDs zero-pad the block number to 12 digits and the log index to 6.
_ID_WIDTHS = (12, 6)


def is_event(*event_names: str) -> Column:
    """Check whether the row's event name is one of ``event_names``."""
    return col("event_name").isin(*event_names)


def map_event_label(labels: dict[str, str]) -> Column:
    """Look up the row's event name in ``labels``, returning null if it is missing."""
    return coalesce(*(when(is_event(name), label) for name, label in labels.items()))


def position() -> Column:
    """Return the event position as a sortable struct."""
    return struct(*POSITION)


def position_ordered_struct(*columns: Column | str) -> Column:
    """Build a struct that sorts by position, so ``min`` selects a group's earliest event and ``max`` its latest."""
    return struct(*POSITION, *columns)


def entity_id() -> Column:
    """Format the position as an ID, such as ``000380000000-000012``. Longer numbers are not truncated."""
    block_number, log_index = (
        _zero_pad(name, width) for name, width in zip(POSITION, _ID_WIDTHS)
    )
    return concat(block_number, lit("-"), log_index)


def payment_id() -> Column:
    """Build an ID from the transaction hash and log index, reproducible by anyone indexing the same blocks."""
    return concat("tx_hash", lit("-"), col("log_index").cast("string"))


def window_start(window_size: int) -> Column:
    """Return the first block of the row's window, with windows aligned to multiples of ``window_size``."""
    block_number = col("block_number")
    return block_number - block_number % window_size


def _zero_pad(column_name: str, width: int) -> Column:
    digits = col(column_name).cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")
