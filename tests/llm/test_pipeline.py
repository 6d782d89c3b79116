"""Tests for the corpus pipeline and reports, using a corpus with known cases. All insults and PII are synthetic."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from applytics.llm import queries
from applytics.sources.store import Store
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    sort_tuples,
    generate_text,
    get_vocabulary_path,
)
from tests.support import collect_sorted_tuples

QUESTION = generate_text(40, "question")
ARTICLE = generate_text(300, "article")

TOXIC_ROWS = [
    (n, f"{generate_text(30, n)} you grobnik {generate_text(30, -n)}")
    for n in range(1, 41)
]
NON_TOXIC_ROWS = [(n, generate_text(60, n)) for n in range(41, 161)]
EDGE_CASE_ROWS = [
    (200, None),
    (200, None),
    (201, ""),
    (None, "no id"),
    (202, generate_text(30_000, "long")),
]
DUPLICATE_ROWS = [
    (300, ARTICLE),
    (300, ARTICLE),
    (301, ARTICLE),
    (302, f"{ARTICLE} and so on"),
]
CONTAMINATED_ROW = (
    400,
    f"{generate_text(80, 'before')} {QUESTION.replace('w1', 'v1', 3)} {generate_text(80, 'after')}",
)
PII_ROW = (500, "MIT License. Mail q@mail.example or call +1 (555) 010-0199")


def write_tables(data_dir, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    lengths = pa.array(
        [None if text is None else len(text) for _, text in rows], pa.int64()
    )
    extra_columns = dict.fromkeys(
        ["lang", *CONFLICTING_COLUMNS], pa.nulls(len(rows), pa.string())
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": lengths,
            **extra_columns,
        },
        "labels": {
            "doc_id": range(1, 161),
            "toxic": [int(n <= 40) for n in range(1, 161)],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        [
            *TOXIC_ROWS,
            *NON_TOXIC_ROWS,
            *EDGE_CASE_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            PII_ROW,
        ],
    )


def test_each_stage_affects_only_its_target_rows(
    spark, planted, tmp_path, monkeypatch, stop_at
):
    tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path(queries.PIECE_MODEL)
    )
    stop_at(lambda state: "decontamination" in state["datasets"])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, planted, str(tmp_path))
    encoded_df = corpus_pipeline.run(spark, planted, str(tmp_path))
    clean_rows = [*NON_TOXIC_ROWS, *EDGE_CASE_ROWS, DUPLICATE_ROWS[0]]
    # These words appear in no other document, so each one discloses the email address or phone number.
    masked_row = (
        500,
        "[REMOVED] [REMOVED]. [REMOVED] [EMAIL] [REMOVED] [REMOVED] [PHONE]",
    )
    for stage, expected_rows in {
        "toxicity": [*clean_rows, *DUPLICATE_ROWS[1:], CONTAMINATED_ROW, PII_ROW],
        "jaccard_join": [*clean_rows, CONTAMINATED_ROW, PII_ROW],
        "decontamination": [*clean_rows, PII_ROW],
        "pii": [*clean_rows, masked_row],
    }.items():
        stage_df = Store(spark, str(tmp_path)).read(stage)
        assert (
            stage_df.dtypes == spark.read.parquet(f"{planted}/documents.parquet").dtypes
        )
        assert collect_sorted_tuples(stage_df, "doc_id", "text") == sort_tuples(
            expected_rows
        )
        assert stage_df.filter("NOT n_chars <=> length(text)").isEmpty()
    decoded_rows = (
        (row.doc_id, tokenizer.decode(row.ids))
        for row in encoded_df.filter("sample = 1").collect()
    )
    assert sort_tuples(decoded_rows) == sort_tuples(
        (doc_id, text or "") for doc_id, text in [*clean_rows, masked_row]
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, planted, str(tmp_path)).inputFiles()
        == encoded_df.inputFiles()
    )


def test_changed_input_triggers_recomputation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda _, docs, __: docs) for name in ("first", "last")],
    )
    for rows in (NON_TOXIC_ROWS, TOXIC_ROWS):
        result = corpus_pipeline.run(
            spark, write_tables(tmp_path, rows), f"{tmp_path}/out"
        )
        assert collect_sorted_tuples(result, "doc_id", "text") == rows


def test_empty_input_returns_empty_result(spark, tmp_path):
    get_vocabulary_path(queries.PIECE_MODEL)
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()


def test_reports_summarize_operator_results(spark, planted):
    def get_report_row(query, doc_id):
        return collect_sorted_tuples(
            query(spark, planted).filter(f"doc_id = {doc_id}")
        )[0][1:]

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    entity_spans = "email:18:32,phone:41:58"
    term_spans = "term:0:3,term:4:11,term:13:17,term:33:35,term:36:40"
    assert get_report_row(queries.license_scan, 500) == (12, 1, 0, 0, "mit", "mit", 1.0)
    assert get_report_row(queries.personal_data, 500)[:6] == (
        1,
        0,
        0,
        1,
        sha256(entity_spans),
        f"{entity_spans},{term_spans}",
    )
    assert get_report_row(queries.repeated_passages, 302) == (
        303,
        300,
        sha256("and so on"),
        1,
    )


def test_held_out_rows_are_scored_but_excluded_from_training(spark, tmp_path):
    data_dir = write_tables(tmp_path, [*TOXIC_ROWS, *NON_TOXIC_ROWS])
    ids = range(1, 161)
    is_held_out = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in ids}
    flipped_labels = pa.table(
        {"doc_id": ids, "toxic": [int((n <= 40) != is_held_out[n]) for n in ids]}
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    predictions = collect_sorted_tuples(
        queries.toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert predictions == [(n, is_held_out[n], int(n <= 40)) for n in ids]
