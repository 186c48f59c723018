"""Near-duplicate detection with SimHash: similar texts have fingerprints with a small Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_digest

from blockweir.errors import ConfigurationError
from blockweir.functions.basics import unique_column_name
from blockweir.llm.frames import document_key, text_or_empty
from blockweir.llm.gray_index import find_hamming_links
from blockweir.llm.groups import with_component_minimum
from blockweir.llm.workers import make_arrow_udf
from blockweir.operators.joins import lookup_join
from blockweir.sources.scratch import materialized, scratch_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# The largest chunk size that cannot overflow a 16-bit counter.
_SHINGLES_PER_CHUNK = 65_535


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component forms a group.
    ``component_id`` is the group's smallest id, and ``kept`` flags that document. The search finds every matching
    pair, and fingerprints are deduplicated before comparison.

    Null, empty and blank texts have fingerprint 0 and therefore form one group. Texts are never truncated.
    Duplicate rows get identical results. Different texts with the same id are grouped independently, with ties
    broken by a hash of the text. Null ids sort last, so ``component_id`` is null only if every id in the group is
    null. Empty input returns no rows. Other columns are ignored.
    """
    groups_df = _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return groups_df.select(
        col("id").alias(id_column), "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row that :func:`near_duplicate_groups` keeps from each group, with all columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups_df = _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    )
    # Flatten the key: dropDuplicates reuses the join's shuffle on top-level columns, but not on a struct.
    key_columns = {
        unique_column_name(f"_{field}", docs): field
        for field in groups_df.schema["key"].dataType.names
    }
    kept_keys_df = groups_df.filter("kept").select("key.*").toDF(*key_columns)
    keyed_df = docs.withColumns(
        {
            name: document_key(id_column, text_column)[field]
            for name, field in key_columns.items()
        }
    )
    return (
        keyed_df.join(kept_keys_df, list(key_columns), "left_semi")
        .dropDuplicates(list(key_columns))
        .drop(*key_columns)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles. Text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ConfigurationError(
            "a shingle needs at least one word, and the distance must be from 0 to 63"
        )
    spark = docs.sparkSession
    simhash_udf = make_arrow_udf(
        spark, partial(_fingerprint_batch, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialized(
        docs.select(
            col(id_column).alias("id"),
            document_key(id_column, text_column).alias("key"),
            simhash_udf(text_or_empty(text_column).cast("binary")).alias("fingerprint"),
        )
    )
    with scratch_folder(spark, "simhash") as folder:
        nodes_df = fingerprints_df.groupBy(col("fingerprint").alias("node"))
        nodes_df = nodes_df.agg(
            F.min("id").alias("component_id"), F.min("key").alias("first_key")
        )
        nodes_df = materialized(nodes_df, f"{folder}/nodes")
        edges_df = find_hamming_links(
            nodes_df.select(col("node").alias("fingerprint")), max_distance, folder
        )
        groups_df = materialized(
            with_component_minimum(nodes_df, edges_df, "component_id", "first_key")
        )
    labelled_df = lookup_join(
        fingerprints_df,
        groups_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    return labelled_df.withColumn("kept", col("key") == col("first_key"))
