import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stayhouse.llm.corpus import store
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)

BENCHMARK_ITEM = generate_text(-1, 30)


def dataset(spark, dataset_dir, rows):
    documents(spark, rows, lang=pa.string()).write.parquet(
        str(dataset_dir / "documents.parquet")
    )
    pq.write_table(
        pa.table({"doc_id": range(200), "quality": [1] * 199 + [None]}),
        dataset_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        dataset_dir / "benchmark.parquet",
    )
    return str(dataset_dir)


@pytest.fixture
def stage_results(monkeypatch):
    results = {}

    def store_and_capture(df, label):
        results[label] = store(df, label)
        return results[label]

    monkeypatch.setattr(corpus_pipeline, "store", store_and_capture)
    return results


def test_each_stage_drops_the_expected_documents(spark, tmp_path, stage_results):
    clean_rows = [
        (doc_id, generate_text(doc_id + 2, 150), "aa") for doc_id in range(200)
    ]
    # Synthetic junk, duplicates and a benchmark leak. Language "zz" has no trusted documents, so it is not quality-filtered.
    text = generate_text(500, 200)
    injected_rows = [
        (300, text.replace(" ", "$$$ "), "aa"),
        (301, text + " ", "zz"),
        (302, text, "zz"),
    ]
    injected_rows += [
        (303, apply_random_edits(text, 1, 2), "zz"),
        (304, f"{generate_text(501, 90)} {BENCHMARK_ITEM}", "zz"),
    ]
    edge_case_rows = [
        (None, generate_text(502, 50), "zz"),
        (305, None, None),
        (306, "", "zz"),
        *[(307, generate_text(503, 100_000), "zz")] * 2,
    ]
    rows = clean_rows + injected_rows + edge_case_rows
    tokenized_by_id = collect_by_id(
        corpus_pipeline.run(spark, dataset(spark, tmp_path, rows))
    )

    texts = {doc_id: text for doc_id, text, _ in rows}
    dropped_by_stage = {}
    remaining_ids = set(texts)
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            stage_results[stage_name].dtypes
            == documents(spark, [], lang=pa.string()).dtypes
        )
        retained_by_id = collect_by_id(stage_results[stage_name])
        assert all(
            row.text == texts[doc_id] and row.kept == "clash"
            for doc_id, row in retained_by_id.items()
        )
        dropped_by_stage[stage_name], remaining_ids = (
            remaining_ids - retained_by_id.keys(),
            set(retained_by_id),
        )
    low_quality_ids = dropped_by_stage.pop("quality")
    assert 300 in low_quality_ids and len(low_quality_ids) <= 2
    assert dropped_by_stage == {
        "exact_dedup": {302, 306},
        "near_dedup": {303},
        "decontamination": {304},
    }
    assert {doc_id: row.decoded_sha256 for doc_id, row in tokenized_by_id.items()} == {
        doc_id: hashlib.sha256((texts[doc_id] or "").encode()).hexdigest()
        for doc_id in remaining_ids
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, dataset(spark, tmp_path, [])).collect() == []
