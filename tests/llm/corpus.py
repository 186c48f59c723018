"""Helpers for building small synthetic test corpora."""

from collections.abc import Hashable, Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blockweir.sources.inputs import literal_table
from tests.support.sessions import sample_folder

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne po ra si tu vé wo zü".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 30) -> str:
    """Generate random text with no repeated word sequences, within one text or across seeds."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, to exercise multiple tasks with few Python workers."""
    return literal_table(spark, rows, schema).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def load_sample_rows(name: str, scale_factor: str = "sf0.001") -> list[dict]:
    """Load all rows of a sample table as dicts."""
    return pq.read_table(sample_folder(scale_factor) / f"{name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
