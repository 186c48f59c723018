"""Tests for resuming an interrupted pipeline."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, upper, when

from blockweir.errors import ConfigurationError
from blockweir.llm.stages import run_stages
from tests.llm.corpus import table
from tests.support.compare import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def with_text(spark, docs, corpus):
    return docs.dropna()


def in_capitals(spark, docs, corpus):
    return docs.withColumn("text", upper("text"))


def stops_while_writing(spark, docs, corpus):
    return docs.withColumn(
        "text", when(col("doc_id") == 3, raise_error("stopped")).otherwise(col("text"))
    )


STAGES = [("filter", with_text), ("rewrite", in_capitals)]


def prepare_folders(
    spark, tmp_path, rows=((1, "a"), (2, None), (3, "c"))
) -> tuple[str, str]:
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), f"{tmp_path}/work"


def test_resume_reruns_only_the_incomplete_stage(spark, tmp_path):
    corpus, work_dir = prepare_folders(spark, tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        list(
            run_stages(
                spark,
                [("filter", with_text), ("rewrite", stops_while_writing)],
                corpus,
                work_dir,
            )
        )
    results = list(
        run_stages(
            spark,
            [("filter", stops_while_writing), ("rewrite", in_capitals)],
            corpus,
            work_dir,
        )
    )
    assert [(result.name, result.rows) for result in results] == [
        ("filter", 2),
        ("rewrite", 2),
    ]
    assert collect_sorted_rows(spark.read.parquet(results[-1].path)) == [
        (1, "A"),
        (3, "C"),
    ]
    assert list(run_stages(spark, STAGES, corpus, work_dir)) == results


def test_resume_rejects_changed_inputs_or_stages(spark, tmp_path):
    corpus, work_dir = prepare_folders(spark, tmp_path)
    list(run_stages(spark, STAGES, corpus, work_dir))
    with pytest.raises(ConfigurationError, match="new folder"):
        list(run_stages(spark, STAGES[::-1], corpus, work_dir))
    with pytest.raises(ConfigurationError, match="name of its own"):
        list(run_stages(spark, STAGES * 2, corpus, work_dir))
    table(spark, [(1, 0)], LABEL_SCHEMA).write.mode("append").parquet(
        f"{corpus}/labels.parquet"
    )
    with pytest.raises(ConfigurationError, match="new folder"):
        list(run_stages(spark, STAGES, corpus, work_dir))


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert [
        result.rows
        for result in run_stages(spark, STAGES, *prepare_folders(spark, tmp_path, []))
    ] == [0, 0]
