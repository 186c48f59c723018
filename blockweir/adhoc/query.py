"""Run ad hoc SQL queries and load user-defined view files.

Spark's parser determines whether a statement is a query. This blocks an accidental ``INSERT`` or ``DROP``,
but it is not a sandbox: a query can call any function available in the session.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from blockweir.adhoc.views import create_view_session
from blockweir.errors import BrokenViewError, RefusedRequestError
from blockweir.session import rebind_to_session
from blockweir.sources.dataset import Dataset
from blockweir.sources.files import Folder

# View files can be local, package resources, or on any file system that Spark can access.
ViewFolder = Traversable | Folder

EXAMPLE_VIEWS = files("blockweir.adhoc") / "example_views"

_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COMMENT = re.compile(rf"({_QUOTED})|--[^\n]*|/\*(?!\+).*?\*/", re.DOTALL)
_STATEMENT = re.compile(rf"(?:{_QUOTED}|[^;])+", re.DOTALL)
_CREATE_VIEW = re.compile(
    r"CREATE\s+(?:OR\s+REPLACE\s+)?(?:TEMP(?:ORARY)?\s+)?VIEW\s", re.IGNORECASE
)


def run_sql(
    data: Dataset, query: str, views_folder: ViewFolder | None = None
) -> DataFrame:
    """Run a single read-only ``query``, which may reference the views defined in ``views_folder``."""
    statements = _split_statements(query)
    if len(statements) != 1:
        raise RefusedRequestError("give exactly one query")
    session = load_views(data, views_folder, for_query=statements[0])
    try:
        # Only queries are valid inside parentheses, so write statements fail to parse and never run.
        return rebind_to_session(session.sql(f"({statements[0]})"), data.spark)
    except ParseException as error:
        raise RefusedRequestError(f"not a read-only query: {error}") from error


def load_views(
    data: Dataset, folder: ViewFolder | None, for_query: str = ""
) -> SparkSession:
    """Create a session with the views in ``folder`` and any built-in relations they or ``for_query`` reference.

    The ``*.sql`` files contain ``CREATE VIEW`` statements. They are loaded as temporary views in file name
    order, so later views can depend on earlier ones. No temporary views are shared with the caller's session.
    """
    view_files = _read_view_files(folder) if folder else []
    definitions = [
        (file_name, statement)
        for file_name, sql_text in view_files
        for statement in _split_statements(sql_text)
    ]
    session = create_view_session(
        data,
        mentioned_in=" ".join(
            [for_query, *(statement for _, statement in definitions)]
        ),
    )
    for file_name, statement in definitions:
        prefix_match = _CREATE_VIEW.match(statement)
        if not prefix_match:
            raise BrokenViewError(
                f"{file_name}: a view file may only hold CREATE VIEW statements"
            )
        try:
            session.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {statement[prefix_match.end() :]}"
            )
        except PySparkException as error:
            raise BrokenViewError(f"{file_name}: {error}") from error
    return session


def _read_view_files(folder: ViewFolder) -> list[tuple[str, str]]:
    """Return the name and contents of each ``*.sql`` file, sorted by name."""
    if isinstance(folder, Folder):
        return [
            (name, folder.read_text(name))
            for name in folder.names()
            if name.endswith(".sql")
        ]
    return sorted(
        (entry.name, entry.read_text())
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    )


def _split_statements(sql_text: str) -> list[str]:
    """Strip comments from ``sql_text`` and split it on unquoted semicolons."""
    stripped_sql = _COMMENT.sub(lambda match: match.group(1) or " ", sql_text)
    return [
        statement.strip()
        for statement in _STATEMENT.findall(stripped_sql)
        if statement.strip()
    ]
