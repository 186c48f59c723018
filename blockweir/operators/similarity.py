"""An exact Jaccard similarity join that uses prefix filtering to avoid comparing all pairs.

Identical sets are deduplicated first. Each set's items are then sorted by ascending frequency:
two similar sets must share an item in their prefixes (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008), so frequent items generate no candidates unless sets consist
mostly of them. Sets are stored as one row per item and are never collected into arrays.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    col,
    conv,
    expr,
    greatest,
    least,
    lit,
    sha2,
    struct,
)

from blockweir.errors import ConfigurationError
from blockweir.operators.joins import lookup_join, salted_join
from blockweir.operators.running import running_total, with_running_measures
from blockweir.sources.scratch import materialized


def find_similar_sets(
    df: DataFrame, owner_col: str, item_col: str, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of owners whose item sets have a Jaccard similarity of at least ``threshold``.

    Returns ``owner_a`` < ``owner_b``, the number of ``shared`` items and the ``similarity``. Sets
    smaller than ``min_size`` are excluded.
    """
    if not 0 < threshold <= 1:
        raise ConfigurationError(
            "the similarity threshold must be above 0 and at most 1"
        )
    owner_items = (
        df.select(col(owner_col).alias("owner"), col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    owners = materialized(_owners_by_set(owner_items, min_size))
    distinct_sets = owners.filter(col("owner") == col("set"))
    items = materialized(
        owner_items.join(distinct_sets, "owner").select("set", "size", "bitmap", "item")
    )

    exact_threshold = Fraction(str(threshold))
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(items, exact_threshold), items, exact_threshold
    )
    size = col("size")
    identical_pairs = distinct_sets.filter(col("copies") > 1).select(
        col("set").alias("small"),
        col("set").alias("large"),
        size.alias("shared"),
        size.alias("either"),
    )
    return _expand_to_owner_pairs(
        materialized(similar_pairs.unionByName(identical_pairs)), owners
    )


def _owners_by_set(owner_items: DataFrame, min_size: int) -> DataFrame:
    """Return each owner with the ``size`` and ``bitmap`` of its set.

    ``set`` identifies each distinct set by its minimum owner, and ``copies`` counts its owners.
    """
    # Build an order-independent set fingerprint by XOR-aggregating two 60-bit chunks of each item's SHA-256.
    digest = sha2(col("item").cast("string"), 256)
    hash_chunks = [
        bit_xor(conv(digest.substr(start, 15), 16, 10).cast("long"))
        for start in (1, 16)
    ]
    sets = (
        owner_items.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            array(*hash_chunks).alias("fingerprint"),
            bit_or(expr("shiftleft(1L, pmod(hash(item), 64))")).alias("bitmap"),
        )
        .filter(col("size") >= min_size)
    )
    dedup_keys = ["size", "fingerprint"]
    set_ids = sets.groupBy(dedup_keys).agg(
        F.min("owner").alias("set"), F.count("*").alias("copies")
    )
    return lookup_join(sets, set_ids, dedup_keys).drop("fingerprint")


def _meets_threshold(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``count >= ratio * total`` in integer arithmetic, so rounding never drops a pair at the threshold."""
    return count * ratio.denominator >= total * ratio.numerator


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate pairs of sets whose prefixes overlap and that can still meet the threshold."""
    item_frequencies = items.groupBy("item").agg(F.count("*").alias("popularity"))
    ranked = with_running_measures(
        lookup_join(items, item_frequencies, "item"),
        ["set"],
        ["popularity", "item"],
        rank=running_total(lit(1)),
    )
    # `rest` counts this item and all later ones: an upper bound on the overlap if no earlier item is shared.
    prefixes = materialized(
        ranked.withColumn("rest", col("size") - col("rank") + 1)
        .filter(
            (col("popularity") > 1)
            & _meets_threshold(col("rest"), threshold, col("size"))
        )
        .select("item", struct("size", "set", "rest", "bitmap").alias("entry"))
    )
    # Two sets meet the threshold if their overlap is at least this fraction of their combined size. The combined
    # size is at least twice that of the smaller set, so the smaller set can use an even shorter prefix.
    min_overlap_ratio = threshold / (1 + threshold)
    short_prefixes = prefixes.filter(
        _meets_threshold(col("entry.rest"), 2 * min_overlap_ratio, col("entry.size"))
    )
    prefix_matches = salted_join(
        short_prefixes.withColumnRenamed("entry", "small"),
        prefixes.withColumnRenamed("entry", "large"),
        "item",
    )
    combined_size = col("small.size") + col("large.size")
    # Each item sets one of 64 bits, so the bitmaps' Hamming distance is a lower bound on the symmetric difference.
    hamming_distance = bit_count(col("small.bitmap").bitwiseXOR(col("large.bitmap")))
    return (
        prefix_matches.filter(
            _meets_threshold(
                combined_size - hamming_distance, 2 * min_overlap_ratio, combined_size
            )
        )
        .filter(col("small") < col("large"))
        .filter(
            _meets_threshold(
                least("small.rest", "large.rest"), min_overlap_ratio, combined_size
            )
        )
        .select(
            col("small.set").alias("small"),
            col("large.set").alias("large"),
            combined_size.alias("both_sizes"),
        )
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates that meet the threshold, with their intersection and union sizes."""
    return (
        salted_join(
            candidates, items.select(col("set").alias("small"), "item"), "small"
        )
        .join(items.select(col("set").alias("large"), "item"), ["large", "item"])
        .groupBy("small", "large", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .select(
            "small",
            "large",
            "shared",
            (col("both_sizes") - col("shared")).alias("either"),
        )
        .filter(_meets_threshold(col("shared"), threshold, col("either")))
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand each pair of deduplicated sets into all pairs of their owners."""
    small_owners = owners.select(col("set").alias("small"), col("owner").alias("one"))
    large_owners = owners.select(col("set").alias("large"), col("owner").alias("other"))
    return (
        salted_join(set_pairs.join(small_owners, "small"), large_owners, "large")
        .filter((col("small") != col("large")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("owner_a"),
            greatest("one", "other").alias("owner_b"),
            "shared",
            (col("shared") / col("either")).alias("similarity"),
        )
    )
