"""Table, view and column descriptions, loaded from a user-editable TOML file.

::

    [curation__burned]
    description = "A curator gives shares back."

    [curation__burned.columns.signal]
    description = "The shares that were destroyed."

Missing entries fall back to descriptions generated from the ABIs, then to the built-in defaults.
"""

import json
import re
import tomllib
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame

from blockweir.adhoc.declared import sql_columns
from blockweir.adhoc.query import ViewFolder, load_views
from blockweir.adhoc.views import get_column_metadata, get_relation_loaders
from blockweir.errors import ConfigurationError
from blockweir.sources.catalog import Event
from blockweir.sources.dataset import Dataset
from blockweir.sources.inputs import literal_table

# Keyed by (relation, column). A column of None refers to the relation itself.
Descriptions = dict[tuple[str, str | None], str]

# Wildcard relation that provides default descriptions for same-named columns in any relation.
_ANY_RELATION = "*"
_BUILT_IN_DESCRIPTIONS_FILE = files("blockweir.adhoc") / "descriptions.toml"
_TEXT_FORMAT_NOTES = {
    "uint256": " It is base-10 text: cast it before you sum or compare it. It can exceed 38 digits.",
    "bool": " It is the text true or false.",
}


def describe(
    data: Dataset,
    name: str | None = None,
    path: Path | None = None,
    views_folder: ViewFolder | None = None,
) -> DataFrame:
    """Return descriptions of all tables and views, including user-defined views, or of ``name`` and its columns."""
    descriptions = _parse_descriptions(
        _BUILT_IN_DESCRIPTIONS_FILE.read_text(), _BUILT_IN_DESCRIPTIONS_FILE.name
    ) | _descriptions_from_abis(data)
    descriptions |= _parse_descriptions(path.read_text(), path) if path else {}
    user_views = _get_user_view_columns(data, views_folder) if views_folder else {}
    if name is None:
        rows = [
            (relation, descriptions.get((relation, None)))
            for relation in [*get_relation_loaders(data), *user_views]
        ]
        return literal_table(data.spark, rows, "name string, description string")
    columns = (
        user_views[name] if name in user_views else get_column_metadata(data, name)
    )
    rows = [(name, None, None, descriptions.get((name, None)))]
    rows += [
        (
            *column,
            descriptions.get(
                (name, column[0]), descriptions.get((_ANY_RELATION, column[0]))
            ),
        )
        for column in columns
    ]
    return literal_table(
        data.spark, rows, "name string, type string, mark string, description string"
    )


def seed_descriptions(data: Dataset, path: Path) -> int:
    """Append missing descriptions to ``path`` and return the number added. Existing entries are never modified."""
    text = path.read_text() if path.exists() else ""
    existing = _parse_descriptions(text, path)
    defaults = _parse_descriptions(
        _BUILT_IN_DESCRIPTIONS_FILE.read_text(), _BUILT_IN_DESCRIPTIONS_FILE.name
    ) | _descriptions_from_abis(data)
    entries = [
        _format_toml_entry(*key, description)
        for key, description in defaults.items()
        if key not in existing
    ]
    _parse_descriptions(
        text + "".join(entries), f"{path}, once the missing entries are added,"
    )
    with path.open("a") as file:
        file.writelines(entries)
    return len(entries)


def _descriptions_from_abis(data: Dataset) -> Descriptions:
    return {
        key: text
        for event in data.listed_events()
        for key, text in _describe_event(event).items()
    }


def _describe_event(event: Event) -> Descriptions:
    signature = f"{event.name}({', '.join(f'{param.abi_type} {param.name}'.strip() for param in event.parameters)})"
    descriptions = {
        (
            event.table_name,
            None,
        ): f"One row for each {signature} of the contract {event.contract_alias}."
    }
    for column, index in sql_columns(event).items():
        parameter = event.parameters[index]
        type_label = f"{'indexed ' * parameter.is_indexed}{parameter.abi_type}"
        format_note = _TEXT_FORMAT_NOTES.get(parameter.abi_type, "")
        descriptions[event.table_name, column] = (
            f"The {type_label} parameter {parameter.name or index} of {event.name}.{format_note}"
        )
    return descriptions


def _get_user_view_columns(
    data: Dataset, folder: ViewFolder
) -> dict[str, list[tuple[str, str, None]]]:
    session = load_views(data, folder)
    built_in_names = {name.lower() for name in get_relation_loaders(data)}
    names = [
        row.viewName
        for row in session.sql("SHOW VIEWS").filter("isTemporary").collect()
    ]
    return {
        name: [(*column, None) for column in session.table(name).dtypes]
        for name in names
        if name not in built_in_names
    }


def _parse_descriptions(text: str, source: object) -> Descriptions:
    try:
        entries = {}
        for relation, relation_entry in tomllib.loads(text).items():
            entries[relation, None] = relation_entry
            entries |= {
                (relation, column): entry
                for column, entry in relation_entry.get("columns", {}).items()
            }
        return {
            key: str(entry["description"])
            for key, entry in entries.items()
            if "description" in entry.keys()
        }
    except (tomllib.TOMLDecodeError, AttributeError) as error:
        raise ConfigurationError(
            f"{source} is not a file of descriptions: {error}"
        ) from error


def _format_toml_entry(relation: str, column: str | None, description: str) -> str:
    key_path = [relation] if column is None else [relation, "columns", column]
    header = ".".join(
        key if re.fullmatch(r"[A-Za-z0-9_]+", key) else json.dumps(key)
        for key in key_path
    )
    return (
        f"\n[{header}]\ndescription = {json.dumps(description, ensure_ascii=False)}\n"
    )
