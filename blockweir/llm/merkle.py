"""Merkle tree manifests with a single root hash for a dataset and an inclusion proof for every row.

Each shard's rows are the leaves of a Merkle tree, and the shard roots are the leaves of a top-level tree. A
shard can therefore be shipped and verified independently, and a row's proof needs only a few digests per level.

Each level is built from the one below using self-joins keyed on the index of the first sibling, with the rows in
slot zero producing the parents. Each node is shuffled once and joined with fewer than ``arity`` others, so a shard
of any size is distributed across the cluster. Each level is materialized before the next is built.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from blockweir.errors import ConfigurationError
from blockweir.operators.combine import row_diff, union_all
from blockweir.operators.joins import lookup_join, semi_join
from blockweir.operators.running import running_total, with_running_measures
from blockweir.sources.files import Folder
from blockweir.sources.inputs import literal_table
from blockweir.sources.scratch import materialized, scratch_folder, scratch_path

ARITY = 8
MAX_ARITY = 32

_SUMMARY_FILE = "manifest.json"
_PARENT_SCHEMA = "shard string, index long, digest string, children array<string>"


@dataclass(frozen=True)
class Layout:
    """Manifest settings: the ``columns`` hashed into each leaf, the sort key, an optional shard key and the arity."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    shard_column: str | None = "lang"
    arity: int = ARITY

    def __post_init__(self) -> None:
        if not 2 <= self.arity <= MAX_ARITY or not self.columns:
            raise ConfigurationError(
                f"a manifest needs at least one column, and an arity from 2 to {MAX_ARITY}"
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of the columns, each serialized as ``<bytes>:<value>``, or ``-`` if null."""
        values = [col(name).cast("string") for name in self.columns]
        fields = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return _sha256_concat(*(coalesce(field, lit("-")) for field in fields))

    def shard(self) -> Column:
        """Return a non-null shard key that sorts the null shard first and the rest bytewise by string value."""
        name = col(self.shard_column).cast("string") if self.shard_column else lit(None)
        return coalesce(concat(lit(":"), name), lit(""))

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return the ``shard``, ``id`` and leaf ``digest`` of each row."""
        return df.select(self.shard(), self.id_column, self.leaf()).toDF(
            "shard", "id", "digest"
        )


class Manifest:
    """A manifest written by :func:`write_manifest`. ``root`` is None for an empty dataset."""

    def __init__(self, spark: SparkSession, folder: str):
        if not Folder(spark, folder).has(_SUMMARY_FILE):
            raise ConfigurationError(f"there is no finished manifest at {folder}")
        summary = json.loads(Folder(spark, folder).read_text(_SUMMARY_FILE))
        self.root: str | None = summary["root"]
        self.layout = Layout(**summary["layout"])
        self._shards, self._top = (
            _Trees(
                spark, f"{folder}/{name}", self.layout.arity, summary["heights"][name]
            )
            for name in ("shards", "top")
        )

    def subroots(self) -> DataFrame:
        """Return each ``shard`` name with its ``rows`` count and ``subroot``. Equal subroots imply equal shards."""
        return self._top.level(0).select(
            _shard_name("id").alias("shard"), "rows", col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each recorded row's id, ``leaf``, ``subroot`` and ``proof`` for :func:`compute_root_from_proof`."""
        leaves = self._shards.level(0).withColumnRenamed("digest", "leaf")
        return self._with_proofs(leaves).select(
            col("id").alias(self.layout.id_column), "leaf", "subroot", "proof"
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the dataset row by row. Only digests are shuffled.

        Returns each row's id, the recorded ``leaf``, ``subroot``, ``root`` and ``proof``, the ``folded_root`` computed
        from its content and that proof, and a ``verified`` flag. Each row is matched to the first recorded row with
        the same content, falling back to the same id. Unmatched rows have no proof and fail verification. Rows
        missing from the copy are not reported; use :meth:`changes_since` to find them.
        """
        leaves = self._shards.level(0)
        first_match = F.min(struct("shard", "index", col("digest").alias("leaf")))
        hashed = df.select(
            col(self.layout.id_column).alias("id"), self.layout.leaf().alias("digest")
        )
        hashed = lookup_join(
            materialized(hashed),
            leaves.groupBy("digest").agg(first_match.alias("by_content")),
            "digest",
        )
        hashed = lookup_join(
            hashed, leaves.groupBy("id").agg(first_match.alias("by_id")), "id"
        )
        matched = hashed.withColumn("place", coalesce("by_content", "by_id")).select(
            "id", "digest", "place.*"
        )
        result = self._with_proofs(matched).select(
            col("id").alias(self.layout.id_column),
            "leaf",
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(col("digest"), col("proof")).alias("folded_root"),
        )
        return result.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return the ids whose rows differ from a ``previous`` version, using only the two manifests.

        ``rows_added`` and ``rows_removed`` count each id's rows found in only one version, including duplicates.
        ``change`` is ``added``, ``removed``, or ``changed`` if both apply. Null ids are treated as one id, and
        identical versions return no rows. Shards with an unchanged subroot are skipped.
        """
        if (
            self.layout != previous.layout
            or self.layout.id_column not in self.layout.columns
        ):
            raise ConfigurationError(
                "only manifests with the same layout, whose leaves cover the id, can be compared"
            )

        def get_candidate_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            changed_shards = manifest._top.level(0).join(
                other._top.level(0), ["id", "digest"], "left_anti"
            )
            leaves = semi_join(
                manifest._shards.level(0),
                changed_shards.select(col("id").alias("shard")),
                "shard",
            )
            return leaves.select("shard", "id", "digest", lit(sign).alias("surplus"))

        delta = col("surplus")
        added = col("rows_added")
        removed = col("rows_removed")
        candidates = get_candidate_leaves(self, previous, 1).unionByName(
            get_candidate_leaves(previous, self, -1)
        )
        diff = (
            candidates.groupBy("shard", "id", "digest")
            .agg(F.sum(delta).alias("surplus"))
            .filter(delta != 0)
        )
        ids = diff.groupBy(col("id").alias(self.layout.id_column)).agg(
            F.sum(greatest(delta, lit(0))).alias("rows_added"),
            F.sum(greatest(-delta, lit(0))).alias("rows_removed"),
        )
        return ids.withColumn(
            "change",
            when(removed == 0, "added")
            .when(added == 0, "removed")
            .otherwise("changed"),
        )

    def updated(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        folder: str | None = None,
    ) -> "Manifest":
        """Apply upserts and deletes and write the manifest to a new ``folder``, without reading unchanged rows.

        ``upserts`` replace all recorded rows with the same ids. Ids in ``deletes`` are removed unless also upserted.
        Null ids are treated as one id, and unknown ids in ``deletes`` are ignored. Only ``upserts`` are hashed. The
        trees are rebuilt from digests, producing the same root as :func:`write_manifest` on the updated dataset.
        """
        new = materialized(self.layout.leaves(upserts))
        old = self._shards.level(0)
        drop_ids = (
            new.select("id")
            if deletes is None
            else new.select("id").union(deletes.select(self.layout.id_column))
        )
        unchanged = old.join(
            drop_ids.toDF("gone"), col("id").eqNullSafe(col("gone")), "left_anti"
        )
        return _write_trees(
            unchanged.select(new.columns).unionByName(new), folder, self.layout
        )

    def faults(self) -> DataFrame:
        """Return the ``tree``, ``shard``, ``height`` and ``index`` of each inconsistent node in the stored manifest.

        Every node must be listed once by its parent, and every parent must be the hash of its children, up to the
        root. This detects modified, missing and extra nodes, so run it on a copied manifest before
        :meth:`changes_since` or :meth:`updated` rely on its leaves. Use :meth:`verify` to check leaves against rows
        and their ids. ``tree`` is ``shards``, or ``top`` for the tree over the subroots. An intact manifest returns
        no rows.
        """
        subroots = self._top.level(0).select(col("id").alias("shard"), "digest")
        root = literal_table(
            self._top.spark,
            [("", self.root)] if self.root else [],
            "shard string, digest string",
        )
        return union_all(
            trees.faults(roots).select(
                lit(name).alias("tree"),
                _shard_name("shard").alias("shard"),
                "height",
                "index",
            )
            for name, trees, roots in (
                ("shards", self._shards, subroots),
                ("top", self._top, root),
            )
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        empty_proof = array().cast(
            "array<struct<before: array<string>, after: array<string>>>"
        )
        shards = self._top.with_proofs(
            self._top.level(0), self._top.tops().withColumn("proof", empty_proof)
        )
        subroots = shards.select(
            col("id").alias("shard"), "height", col("digest").alias("subroot"), "proof"
        )
        return self._shards.with_proofs(leaves, materialized(subroots))


def write_manifest(
    df: DataFrame, folder: str | None = None, layout: Layout = Layout()
) -> Manifest:
    """Hash ``df`` and write its manifest to a new ``folder``, which defaults to a scratch folder.

    Digests are lowercase hex SHA-256, and a parent is the hash of its children's concatenated hex digests. Leaves
    are sorted by id within each shard. Each group of ``arity`` consecutive nodes gets a parent, including a final
    partial group, until one node remains. That node, which may be a leaf, is the subroot. Subroots are sorted by
    shard and combined into the root in the same way.

    Nulls hash differently from empty strings, and strings are never truncated. Null ids and the null shard sort
    first. Ties on id are broken by leaf digest, and each duplicate row gets its own leaf. Empty input has no root.
    Columns outside ``layout`` are ignored. The result is independent of the row order and partitioning of ``df``.
    """
    return _write_trees(layout.leaves(df), folder, layout)


def _write_trees(leaves: DataFrame, folder: str | None, layout: Layout) -> Manifest:
    spark = leaves.sparkSession
    folder = folder or scratch_path(spark, "manifest")
    shards = _Trees.build(leaves, f"{folder}/shards", layout.arity)
    subroots = shards.tops().join(
        shards.level(0).groupBy("shard").agg(count("*").alias("rows")), "shard"
    )
    subroots = subroots.withColumnsRenamed(
        {"shard": "id", "subroot": "digest"}
    ).withColumn("shard", lit(""))
    top_tree = _Trees.build(subroots, f"{folder}/top", layout.arity)
    summary = {
        "root": top_tree.level(top_tree.height).agg(F.max("digest")).first()[0],
        "layout": asdict(layout),
        "heights": {"shards": shards.height, "top": top_tree.height},
    }
    Folder(spark, folder).publish_text(_SUMMARY_FILE, json.dumps(summary))
    return Manifest(spark, folder)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. Each step lists the siblings ``before`` and ``after`` the node."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["before"], node, step["after"]),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and left to right."""
    return _sha256_concat(
        transform(proof, lambda step: concat_ws("", step["before"], step["after"]))
    )


@dataclass(frozen=True)
class _Trees:
    """One Merkle tree per ``shard``, with a table per level. Level 0 holds the leaves; parents list their children."""

    spark: SparkSession
    folder: str
    arity: int
    height: int

    @classmethod
    def build(cls, leaves: DataFrame, folder: str, arity: int) -> "_Trees":
        spark = leaves.sparkSession
        with scratch_folder(spark, "leaves") as scratch:
            # Materialize the tiebreaker for duplicate leaves so it stays stable across task retries.
            leaves = materialized(
                leaves.withColumn("copy", monotonically_increasing_id()),
                f"{scratch}/unordered",
            )
            leaves = with_running_measures(
                leaves, ["shard"], ["id", "digest", "copy"], index=running_total(lit(1))
            )
            nodes = materialized(
                leaves.withColumn("index", col("index") - 1).drop("copy"),
                f"{folder}/level-0",
            )
        last_index = nodes.agg(F.max("index")).first()[0] or 0
        height = 0
        while arity**height <= last_index:
            height += 1
            nodes = materialized(
                _build_parent_level(nodes, arity), f"{folder}/level-{height}"
            )
        return cls(spark, folder, arity, height)

    def level(self, height: int) -> DataFrame:
        reader = self.spark.read.schema(_PARENT_SCHEMA) if height else self.spark.read
        return reader.parquet(f"{self.folder}/level-{height}")

    def tops(self) -> DataFrame:
        """Return each tree's ``height`` and its root digest as ``subroot``."""
        first_nodes = union_all(
            self.level(height)
            .filter("index = 0")
            .select("shard", "digest", lit(height).alias("height"))
            for height in range(self.height + 1)
        )
        root_aggs = F.max("height").alias("height"), max_by("digest", "height").alias(
            "subroot"
        )
        return first_nodes.groupBy("shard").agg(*root_aggs)

    def faults(self, roots: DataFrame) -> DataFrame:
        """Return positions of nodes inconsistent with their children, their parent or the ``digest`` in ``roots``."""
        keys = ["shard", "height", "index"]
        levels = [
            self.level(height).withColumn("height", lit(height))
            for height in range(self.height + 1)
        ]
        nodes = union_all([literal_table(self.spark, [], _PARENT_SCHEMA), *levels])
        children = nodes.select(
            *keys, posexplode("children").alias("slot", "digest")
        ).withColumns(
            {
                "height": col("height") - 1,
                "index": col("index") * self.arity + col("slot"),
            }
        )
        roots = roots.join(self.tops(), "shard", "left").withColumn("index", lit(0))
        unmatched = row_diff(
            nodes.select(*keys, "digest"),
            union_all([children, roots]).select(*keys, "digest"),
        )
        hash_mismatches = nodes.filter(
            (col("height") > 0) & (col("digest") != _sha256_concat("children"))
        )
        return unmatched.select(keys).union(hash_mismatches.select(keys)).distinct()

    def with_proofs(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Propagate ``subroot`` and ``proof`` from ``roots`` to the leaves, adding one proof step per level.

        Proofs are large, but they are only attached to the leaves after the final shuffle.
        """
        parents = []
        for height in range(self.height, -1, -1):
            level_roots = roots.filter(col("height") == height).drop("height")
            level_roots = level_roots.withColumns(
                {"index": lit(0), "children": lit(None).cast("array<string>")}
            )
            parent_proofs = union_all([level_roots, *parents]).selectExpr(
                "shard", "index AS parent", "children AS run", "subroot", "proof"
            )
            parents = [
                self._one_step_down(
                    self.level(height) if height else leaves, parent_proofs
                )
            ]
        return parents[0]

    def _one_step_down(self, nodes: DataFrame, parents: DataFrame) -> DataFrame:
        slot = (col("index") % self.arity).cast("int")
        step = struct(
            F.slice("run", 1, slot).alias("before"),
            F.slice("run", slot + 2, self.arity).alias("after"),
        )
        proof = when(col("run").isNull(), col("proof")).otherwise(
            concat(array(step), "proof")
        )
        nodes = nodes.withColumn("parent", expr(f"index DIV {self.arity}"))
        return (
            nodes.join(parents, ["shard", "parent"], "left")
            .withColumn("proof", proof)
            .drop("parent", "run")
        )


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Build the next level up. A node at index 0 with no siblings is the root of its tree and gets no parent."""
    index = col("index")

    def select_slot(slot: int) -> DataFrame:
        first_sibling = index.bitwiseXOR(slot) if arity == 2 else index - slot
        slot_columns = first_sibling.alias("index"), col("digest").alias(f"slot_{slot}")
        return nodes.filter(index % arity == slot).select("shard", *slot_columns)

    sibling_groups = select_slot(0)
    for slot in range(1, arity):
        sibling_groups = sibling_groups.join(
            select_slot(slot), ["shard", "index"], "left"
        )
    digest_columns = [f"slot_{slot}" for slot in range(arity)]
    return sibling_groups.filter((index > 0) | col("slot_1").isNotNull()).select(
        "shard",
        expr(f"index DIV {arity}").alias("index"),
        _sha256_concat(*digest_columns).alias("digest"),
        array_compact(array(*digest_columns)).alias("children"),
    )


def _shard_name(key: str) -> Column:
    return when(col(key) != "", substr(key, lit(2)))


def _sha256_concat(*parts: Column | str) -> Column:
    """Return the SHA-256 of the concatenated strings and string arrays, skipping nulls."""
    return sha2(concat_ws("", *parts), 256)
