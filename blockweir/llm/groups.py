"""Connected components, computed within each task to avoid emitting all pairs of a dense group, then across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from blockweir.operators.graphs import connected_components
from blockweir.operators.joins import lookup_join


class UnionFind:
    """Disjoint sets over the indices ``0 .. size - 1``. ``roots`` maps each index to the lowest index in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root indices and their roots."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return non_roots, self.roots[non_roots]


def with_component_minimum(
    nodes_df: DataFrame, links_df: DataFrame, *columns: str
) -> DataFrame:
    """Replace each of ``columns`` with its minimum over the row's connected component.

    ``nodes_df`` has one row per ``node``. ``links_df`` holds the edges in the columns ``one`` and ``other``.
    """
    components_df = nodes_df.join(
        connected_components(links_df, "one", "other"), "node", "left"
    )
    components_df = components_df.withColumn("component", coalesce("component", "node"))
    minimums_df = components_df.groupBy("component").agg(
        *(F.min(name).alias(name) for name in columns)
    )
    return lookup_join(components_df.drop(*columns), minimums_df, "component").select(
        nodes_df.columns
    )
