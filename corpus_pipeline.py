"""Pipeline that turns raw documents into packed training sequences.

It filters out low-quality documents, removes near-duplicates and duplicate substrings, redacts PII, then
tokenises and packs the result. Each stage takes a session, the previous stage's output and the corpus
folder. All stages except the last preserve their input columns, including any extra ones. Every stage
returns empty output for empty input and processes texts of any length without truncation.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from blockweir.functions.basics import unique_column_name
from blockweir.llm import bpe, packing
from blockweir.llm.pii import fit_span_model, made_up_examples, redact_personal_data
from blockweir.llm.quality import drop_low_quality, learn_quality_rules
from blockweir.llm.queries import END_OF_DOCUMENT_ID, read_table
from blockweir.llm.repeats import remove_repeats
from blockweir.llm.simhash import drop_near_duplicates
from blockweir.llm.stages import run_stages
from blockweir.session import build_session
from blockweir.sources.scratch import materialized, scratch_folder, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from ``labels``, including null and empty texts.

    Rows are evaluated independently, so duplicates are all kept or all dropped. A text exactly at a threshold is kept.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Null, empty and blank texts are treated as duplicates of each other, so only one of them is kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that occurred earlier and drop documents left empty as a result. Null texts are kept.

    Among identical texts, the one with the smallest id is kept, along with any duplicate rows that share its id.
    """
    cuts_column = unique_column_name("_cuts", docs)
    docs = remove_repeats(docs, cuts_column=cuts_column)
    return _recompute_n_chars(
        docs.filter((size(cuts_column) == 0) | (col("text") != "")).drop(cuts_column)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, including duplicates, and null texts remain null.

    Overlapping spans share the first span's placeholder.
    """
    return _recompute_n_chars(
        redact_personal_data(docs, fit_span_model(made_up_examples(spark)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and packed position. Null texts are treated as empty.

    A text longer than one sequence is split into several chunks. Duplicate rows and equal-length chunks each get a
    distinct position. ``packing.assemble_sequences`` combines the chunks into one row per sequence.
    """
    encoded = bpe.encode(docs.select("doc_id", "text"), bpe.Vocabulary.load())
    return packing.pack(packing.chunk_documents(encoded, END_OF_DOCUMENT_ID))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeats),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus") as folder:
        for name, stage in cleaning_stages:
            docs = materialized(stage(spark, docs, sf_dir), f"{folder}/{name}")
        return materialized(last_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column from ``text``, if that column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _run_and_report(spark: SparkSession, corpus_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's output under ``work_dir`` and print its row count."""
    for result in run_stages(spark, STAGES, corpus_dir, work_dir):
        print(f"{result.name}: {result.rows:,} rows in {result.path}", flush=True)
    return spark.read.parquet(result.path)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences of a corpus folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        chunks = (
            _run_and_report(spark, args.corpus, args.work)
            if args.work
            else run(spark, args.corpus)
        )
        packing.assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
