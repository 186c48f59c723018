"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

import pytest

import corpus_pipeline
from blockweir.llm.bpe import Vocabulary, decode, encode
from tests.llm.corpus import generate_text, table, with_extra_columns
from tests.support.compare import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (4, generate_text(1, 80)),
    (3, generate_text(1, 80)),
    (3, generate_text(1, 80)),
    (5, generate_text(2, 120_000)),
]


def make_documents(spark, rows):
    return table(
        spark,
        [(doc_id, text, None, "hot", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    high_quality = {doc_id: generate_text(doc_id, 300) for doc_id in range(30)}
    low_quality = {
        doc_id: generate_text(doc_id, 100).replace(" ", "$$$ ")
        for doc_id in range(100, 116)
    }
    rows = [
        *high_quality.items(),
        *low_quality.items(),
        (40, None),
        (41, "too short"),
        (0, high_quality[0]),
        (42, high_quality[1].title()),
    ]
    # The email address is synthetic.
    rows += [
        (43, f"{generate_text(43, 200)}\n{generate_text(2, 60)}"),
        (44, f"{generate_text(44, 100)} ada@example.org"),
    ]
    with_extra_columns(
        make_documents(spark, rows), "kept", "removed", "ids"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in high_quality))
        for doc_id in [*high_quality, *low_quality][:-1]
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path))
    expected = {
        **high_quality,
        43: generate_text(43, 200),
        44: f"{generate_text(44, 100)} [EMAIL]",
    }
    # The end-of-document token (ID 0) decodes to an exclamation mark in this vocabulary.
    assert collect_sorted_rows(decode(chunks, Vocabulary.load()), "doc_id", "text") == [
        (d, f"{t}!") for d, t in expected.items()
    ]


def test_cli_reuses_stage_outputs_in_work_directory(spark, tmp_path, capsys):
    rows = [
        (1, generate_text(1, 100)),
        (2, generate_text(1, 100)),
        (3, generate_text(3, 100)),
        (4, None),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    reports = []
    for output in ("first", "second"):
        corpus_pipeline.main(
            [str(tmp_path), f"{tmp_path}/{output}", "--work", f"{tmp_path}/work"]
        )
        reports.append(capsys.readouterr().out.splitlines())
        assert [
            sorted(row.doc_ids)
            for row in spark.read.parquet(f"{tmp_path}/{output}").collect()
        ] == [[1, 3]]
    assert reports[0] == reports[1]
    assert [int(line.split()[1]) for line in reports[0]] == [3, 2, 2, 2, 2]


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"), [(corpus_pipeline.cut_repeats, 3), (corpus_pipeline.redact, 4)]
)
def test_rewriting_stages_preserve_schema_and_recompute_n_chars(spark, stage, kept):
    text = f"{generate_text(1, 60)} 10.0.0.1"
    docs = with_extra_columns(
        make_documents(spark, [(1, None), (2, ""), (3, text), (None, text)]),
        "removed",
        "_cuts",
        "spans",
    )
    result = stage(spark, docs, "")
    rows = result.collect()
    assert result.dtypes == docs.dtypes and len(rows) == kept
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_quality, [3, 3, 4, 5]),
        (corpus_pipeline.keep_one_copy, [1, 3, 5]),
        (corpus_pipeline.cut_repeats, [1, 2, 3, 3, 5]),
        (corpus_pipeline.redact, [1, 2, 3, 3, 4, 5]),
    ],
)
def test_cleaning_stages_handle_edge_cases(spark, tmp_path, stage, kept):
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = stage(spark, make_documents(spark, EDGE_CASE_ROWS), str(tmp_path))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (doc_id, dict(EDGE_CASE_ROWS)[doc_id]) for doc_id in kept
    ]


def test_packing_preserves_token_counts_on_edge_cases(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    packed = corpus_pipeline.pack(spark, docs, "").groupBy("doc_id").sum("length")
    encoded = encode(docs, Vocabulary.load()).selectExpr(
        "doc_id", "size(ids) + 1 AS length"
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        encoded.groupBy("doc_id").sum("length")
    )
