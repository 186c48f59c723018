"""Web archive I/O: write pages as WARC 1.1 files and read WARC files in parallel by byte range."""

from blockweir.llm.warc.boundaries import record_index
from blockweir.llm.warc.reading import read_records, read_warc, resolve_revisits
from blockweir.llm.warc.writing import write_warc

__all__ = [
    "read_records",
    "read_warc",
    "record_index",
    "resolve_revisits",
    "write_warc",
]
