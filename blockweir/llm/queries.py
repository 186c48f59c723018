"""Queries that run each operator with its production settings over a full table in a corpus folder.

The tables are ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``<table>.parquet``. When an
operator's output is large, the query returns digests of it so that runs can be compared.
"""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    format_string,
    length,
    lit,
    lpad,
    sha2,
    size,
    substring,
    transform,
    translate,
    when,
)

from blockweir.llm import bpe, packing
from blockweir.llm.embeddings import cluster_embeddings
from blockweir.llm.main_text import extract_main_text
from blockweir.llm.pii import find_personal_data, fit_span_model, made_up_examples
from blockweir.llm.pii.patterns import BASE_KINDS
from blockweir.llm.quality import evaluate_quality, learn_quality_rules
from blockweir.llm.repeats import remove_repeats
from blockweir.llm.simhash import near_duplicate_groups
from blockweir.llm.toxicity import fit_toxicity_model, score_toxicity
from blockweir.llm.url_rules import apply_url_rules
from blockweir.llm.warc import read_warc, resolve_revisits, write_warc
from blockweir.llm.workers import make_arrow_udf
from blockweir.sources.scratch import materialized, scratch_folder

END_OF_DOCUMENT_ID = 0
TOXICITY_THRESHOLD = 0.7

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
_URL_RULES_SQL = (
    f"(VALUES {', '.join(map(str, URL_RULES.items()))}) AS given (rule, verdict)"
)

# DuckDB SQL equivalent of :func:`url_verdicts` that checks every rule against every URL.
URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT rule, verdict, split_part(rule, '/', 1) AS rule_host, rule[strpos(rule, '/'):] AS rule_path
    FROM {_URL_RULES_SQL}
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY rank() OVER (PARTITION BY page_id, host, path ORDER BY length(rule) DESC) = 1
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint (16 hex digits) and near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's deduplicated text, the removed spans and the number of characters removed."""
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    docs = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return docs.withColumn("removed_chars", removed_chars)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.encode(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        make_arrow_udf(spark, _sha256_of_ids, "string")("ids").alias("ids_sha256"),
        sha2(bpe.decoded(spark, col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. Pages that match no rule are allowed."""
    rules_df = spark.sql(f"SELECT * FROM {_URL_RULES_SQL}")
    return apply_url_rules(read_table(spark, folder, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in a scratch folder, then summarise each record using only those files."""
    with scratch_folder(spark, "archives") as archive_dir:
        write_warc(read_table(spark, folder, "pages"), archive_dir)
        records_df = read_warc(spark, archive_dir).select(
            col("headers")["warc-page-id"].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
            "record_type",
            "record_id",
            "refers_to",
        )
        records_df = materialized(records_df)
    return resolve_revisits(records_df, "page_id", "payload_bytes", "sha1").select(
        "page_id",
        "original.payload_bytes",
        _hex_to_base32(col("original.sha1")).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and the CRC-32 of its token ids."""
    encoded_df = bpe.encode(
        read_table(spark, folder, "documents"), bpe.Vocabulary.load()
    )
    chunks_df = packing.chunk_documents(encoded_df, END_OF_DOCUMENT_ID)
    chunks_df = chunks_df.withColumn(
        "ids_crc32", make_arrow_udf(spark, _crc32_of_ids, "long")("ids")
    ).drop("ids")
    return packing.pack(chunks_df, identity=["doc_id", "piece", "ids_crc32"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_table(spark, folder, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a SHA-256 of the strict-pattern spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_personal_data(docs, fit_span_model(made_up_examples(spark))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and its number of near-duplicates with the same label."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    pages_df = extract_main_text(read_table(spark, folder, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. A third of the labels are ``held_out`` of training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def _sha256_of_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in _to_little_endian_bytes(id_lists)],
        pa.string(),
    )


def _crc32_of_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, _to_little_endian_bytes(id_lists)), pa.int64())


def _to_little_endian_bytes(id_lists: pa.Array) -> Iterator[bytes]:
    ids = id_lists.values.to_numpy().astype("<u4")
    return (
        ids[start:end].tobytes()
        for start, end in pairwise(id_lists.offsets.to_pylist())
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32. Each group of ten hex digits maps to eight characters."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
