from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, remove_secrets, run
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_fixture_rows,
    sorted_rows,
    generate_text,
    replace_random_words,
)
from tests.support import fixture_data_dir
from tickpulse.llm.corpus import SMALL_BATCH_CONFIG
from tickpulse.session import briefly_set
from tickpulse.workspace import materialize_to_parquet

BENCHMARK_ITEM = generate_text("item", 30)


def write_auxiliary_tables(data_dir, labels: dict[int, int], items: list[str]) -> str:
    doc_ids = pa.array(list(labels), pa.int64())
    label_values = pa.array(list(labels.values()), pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": label_values}),
        data_dir / "labels.parquet",
    )
    item_ids = pa.array(range(len(items)), pa.int64())
    texts = pa.array(items, pa.string())
    pq.write_table(
        pa.table({"item_id": item_ids, "text": texts}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 100)) for n in range(90)] + [
        (90, generate_text("long", 50_000))
    ]
    # The low-quality documents, duplicates, benchmark contamination and password are all synthetic.
    low_quality = [
        (n, generate_text(n, 100).replace(" ", "$$$ ")) for n in range(100, 130)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, replace_random_words(clean[1][1], 1, 0)),
        clean[2],
    ]
    injected = [
        (300, f"{generate_text(300, 60)} {BENCHMARK_ITEM}"),
        (400, f"{generate_text(400, 90)} password=made-up-value"),
    ]
    labels = {n: int(n < 100) for n in [*range(70), *range(100, 124), -1, -2, -3]}
    data_dir = write_auxiliary_tables(tmp_path, labels, [BENCHMARK_ITEM])

    docs = documents(
        spark, clean + low_quality + duplicates + injected + EDGE_CASE_ROWS
    ).withColumn("n_chars", F.lit(0).cast("long"))
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in STAGES:
        assert docs.dtypes == expected_dtypes
        stage_input_df, docs = docs, materialize_to_parquet(
            stage(spark, docs, data_dir)
        )
        ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs.filter("doc_id >= 0").select("doc_id").collect()
            )
        )

    expected_ids = [*range(91), 400]
    assert ids_by_stage[0] == sorted([*expected_ids, 2, 200, 201, 300])
    assert ids_by_stage[1] == sorted([*expected_ids, 300])
    assert (
        ids_by_stage[2]
        == ids_by_stage[3]
        == sorted(set(ids_by_stage[4]))
        == expected_ids
    )
    redacted = f"{generate_text(400, 90)} password=<redacted>"
    assert stage_input_df.filter("doc_id = 400").select("text", "n_chars").first() == (
        redacted,
        len(redacted),
    )


def test_stages_after_quality_filter_retain_null_and_empty_texts(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    data_dir = write_auxiliary_tables(tmp_path, {}, [BENCHMARK_ITEM, None])
    for _, stage in STAGES[1:-1]:
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert sorted_rows(
        docs.select("doc_id", "text", "n_chars").collect()
    ) == sorted_rows(expected)
    assert STAGES[-1][1](spark, docs, data_dir).count() == len(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, write_auxiliary_tables(tmp_path, {}, [])).collect() == []


def test_stage_sets_small_batch_size_only_when_unset(spark, tmp_path):
    config_key, batch_size = SMALL_BATCH_CONFIG
    with briefly_set(spark, config_key, "12345678"):
        remove_secrets(spark, documents(spark, []), str(tmp_path))
        assert spark.conf.get(config_key) == "12345678"
        spark.conf.unset(config_key)
        remove_secrets(spark, documents(spark, []), str(tmp_path))
        assert spark.conf.get(config_key) == batch_size


def test_run_leaves_batch_size_unset(spark, tmp_path):
    config_key, _ = SMALL_BATCH_CONFIG
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.conf.unset(config_key)
    run(spark, write_auxiliary_tables(tmp_path, {}, []))
    assert spark.conf.get(config_key, None) is None


def test_removes_low_quality_duplicate_and_contaminated_docs_from_fixture_data(spark):
    packed_ids = {row.doc_id for row in run(spark, fixture_data_dir()).collect()}
    texts = [text for doc_id, text in read_fixture_rows() if doc_id in packed_ids]
    assert 0.7 * len(read_fixture_rows()) < len(texts) == len(set(texts))
    assert not any(
        item in text
        for text in texts
        for _, item in read_fixture_rows("benchmark", ("item_id", "text"))
    )
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_fixture_rows("labels", ("doc_id", "quality"))
        if quality == 0
    }
    assert len(low_quality_ids & packed_ids) <= 0.05 * len(low_quality_ids)
