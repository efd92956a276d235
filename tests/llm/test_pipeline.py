import json
import re

import numpy as np
import pytest

import corpus_pipeline
from hourmesh.llm.corpus import read_documents, stage_to_parquet
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def write_tables(spark, tables_dir, rows, labels) -> str:
    docs = documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs.write.parquet(str(tables_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tables_dir / "labels.parquet"))
    return str(tables_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    clean = [(n, generate_text(n, 150)) for n in range(60)]
    # The low-quality rows are deliberately corrupted, and the email address is synthetic.
    corrupted = [
        (100 + n, generate_text(100 + n, 150).upper().replace(" ", "## "))
        for n in range(20)
    ]
    duplicates = [
        (200, clean[1][1].replace("\n", " ")),
        (201, clean[2][1] + " One more."),
    ]
    with_pii = [(202, generate_text(202, 150) + " ann@mail.example.org")]
    labels = [(n, int(n < 100), 0) for n, _ in clean + corrupted if n % 2] + [
        (None, None, None)
    ]
    tables_dir = write_tables(
        spark,
        tmp_path,
        clean + corrupted + duplicates + with_pii + make_edge_case_rows(),
        labels,
    )

    docs, ids_by_stage = read_documents(spark, tables_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage_to_parquet(stage(spark, docs, tables_dir), name)
        assert result.schema == docs.schema
        docs = result
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.filter("doc_id BETWEEN 0 AND 999").collect()
        )
    assert ids_by_stage == {
        "quality": [*range(60), 200, 201, 202],
        "exact_dedup": [*range(60), 201, 202],
        "near_dedup": [*range(60), 202],
        "pii": [*range(60), 202],
    }
    rows = docs.collect()
    assert [row.doc_id for row in rows].count(9004) == 1
    assert [
        row.doc_id for row in rows if re.search(r"\[EMAIL\]|@", row.text or "")
    ] == [202]
    assert all(
        row.n_chars == len(row.text) and "@" not in row.text for row in rows if row.text
    )

    pieces = corpus_pipeline.pack(spark, docs, tables_dir).collect()
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert sorted(packed_ids.tolist()) == sorted(
        n for row in rows for n in library_ids(row.text)
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(
        spark, tmp_path, [(n, generate_text(n, 5)) for n in range(6)], []
    )
    stages_dir = tmp_path / "stages"
    started_stages = []

    def run_filters(input_dir, **conditions):
        def make_stage(name):
            return name, lambda spark, docs, _: started_stages.append(
                name
            ) or docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(name) for name in conditions]
        )
        return corpus_pipeline.run(spark, input_dir, str(stages_dir))

    with pytest.raises(Exception, match="stopped"):
        run_filters(
            tables_dir,
            even="doc_id % 2 = 0",
            high="doc_id < 4 OR raise_error('stopped')",
        )
    resumed_df = run_filters(tables_dir, even="doc_id % 2 = 0", high="doc_id > 1")
    assert sorted(row.doc_id for row in resumed_df.collect()) == [2, 4]
    assert started_stages == ["even", "high", "high"]
    assert json.loads((stages_dir / "even.json").read_text())["rows"] == 3
    with pytest.raises(ValueError, match="holds the results of"):
        run_filters(write_tables(spark, tmp_path / "other", [], []), even="true")
