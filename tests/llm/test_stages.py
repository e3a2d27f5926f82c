"""Tests for the pipeline stages on injected test cases, and for the model-based queries on held-out labels."""

import random

import pyarrow as pa
import pytest

from skyledger.llm import queries, stages
from skyledger.llm.corpus import read_labels
from skyledger.llm.frames import materialize
from skyledger.sources import files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

STAGES = [
    stages.keep_good_documents,
    stages.keep_one_of_each_group,
    stages.cut_repeated_passages,
    stages.mix_sources,
    stages.tokenize,
]


def write_data_dir(spark, path, documents_df, labels):
    documents_df.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_takes_effect_and_preserves_columns(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 12) for _ in range(40)]
    # Synthetic spam.
    spam_texts = [generate_prose(rng).upper().replace(" ", "!! ") for _ in range(20)]
    unique_text = generate_prose(rng, 12)
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} More.",
        f"{unique_text}|{clean_texts[2][:400]}",
        clean_texts[3][:300],
        *EDGE_CASE_TEXTS[:3],
        EDGE_CASE_TEXTS[-1],
    ]
    texts = clean_texts + spam_texts + injected_texts
    df = make_documents_df(
        spark, texts, sources=[("a", "b", None)[n % 3] for n in range(len(texts))]
    )
    df = with_conflicting_columns(df, "kept", "size", "spans", "epoch", "n_tokens")
    data_dir = write_data_dir(
        spark, tmp_path, df, [(n, int(n < 40), None) for n in range(0, 60, 2)]
    )

    results = [df]
    for stage in STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == df.dtypes for result in results[:-1])
    filtered, deduplicated, trimmed, mixed, encoded = map(by_id, results[1:])
    assert [row.doc_id for row in filtered] == [*range(40), 60, 61, 62, 63, 67]
    assert [row.doc_id for row in deduplicated] == [*range(40), 62, 63, 67]
    assert [row.text for row in trimmed] == [
        *clean_texts,
        f"{unique_text}|",
        EDGE_CASE_TEXTS[-1],
    ] and trimmed[40].n_chars == len(unique_text) + 1
    assert len(mixed) > len({row.doc_id for row in mixed}) and set(mixed) <= set(
        trimmed
    )
    assert [row.doc_id for row in encoded] == [row.doc_id for row in mixed]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 and row.kept == "mine"
        for row in encoded
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        stages.run_stages(
            spark,
            STAGES,
            write_data_dir(spark, tmp_path, make_documents_df(spark, []), []),
        ).collect()
        == []
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_dir(
        spark, tmp_path, make_documents_df(spark, ["a", "b", None, ""]), []
    )
    output_dir = f"{tmp_path}/output"
    calls, original_publish = [], files.publish_text

    def make_filter_stage(condition):
        return lambda _, df, __: calls.append(condition) or df.filter(condition)

    def fail_on_second_stage(spark, path, text):
        if path.endswith("second.json"):
            raise OSError("stopped")
        original_publish(spark, path, text)

    pipeline = [
        ("first", make_filter_stage("doc_id > 0")),
        ("second", make_filter_stage("doc_id < 3")),
        ("third", make_filter_stage("false")),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish_text", fail_on_second_stage)
        stages.resume_stages(spark, pipeline, data_dir, output_dir)
    completed = stages.resume_stages(spark, pipeline, data_dir, output_dir)
    assert stages.resume_stages(spark, pipeline, data_dir, output_dir) == completed
    assert calls == ["doc_id > 0", "doc_id < 3", "doc_id < 3", "false"]
    assert [stage.rows for stage in completed] == [3, 2, 0]
    assert [row.doc_id for row in by_id(spark.read.parquet(completed[1].output))] == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="holds second of"):
        stages.resume_stages(spark, pipeline[1:], data_dir, output_dir)


@pytest.mark.parametrize(
    ("query", "is_right", "accuracy"),
    [
        (queries.quality_grades, "int(kept) = quality", 0.97),
        (queries.toxicity_scores, "predicted = toxic", 0.95),
    ],
)
def test_accuracy_on_held_out_labels(spark, medium_data, query, is_right, accuracy):
    labeled_df = (
        query(spark, medium_data)
        .filter("held_out")
        .join(read_labels(spark, medium_data), "doc_id")
    )
    assert labeled_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy


@pytest.fixture
def usual_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def measure_max_batch_bytes(spark):
    """Return the size in bytes of the largest Arrow batch sent to Python for 8 MB of text in one partition."""

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts_df = spark.range(800, numPartitions=1).selectExpr(
        "id || repeat(' word', 2000) AS text"
    )
    return max(
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    )


@pytest.mark.parametrize(
    "stage",
    [
        stages.keep_good_documents,
        stages.keep_one_of_each_group,
        stages.cut_repeated_passages,
        stages.tokenize,
    ],
)
def test_stage_limits_arrow_batch_size(spark, small_data, usual_batches, stage):
    stage(spark, stages.read_documents(spark, small_data).limit(3), small_data)
    assert measure_max_batch_bytes(spark) < 4 << 20


def test_run_restores_arrow_batch_size(spark, small_data, usual_batches, tmp_path):
    stages.run_stages(spark, [stages.tokenize], small_data)
    stages.resume_stages(
        spark, [("tokens", stages.tokenize)], small_data, str(tmp_path)
    )
    assert measure_max_batch_bytes(spark) > 8_000_000
    spark.conf.set(stages.ARROW_BATCH_BYTES_KEY, "1m")
    stages.run_stages(spark, [stages.tokenize], small_data)
    assert measure_max_batch_bytes(spark) < 2 << 20
