"""Pipeline stages that turn a directory of documents into training tokens. Each takes the previous stage's output.

Every stage except the last preserves its input columns. See the underlying operators for how nulls, duplicate rows
and empty inputs are handled.

Stages set a small ``spark.sql.execution.arrow.maxBytesPerBatch`` unless the session already configures it. Calling a
stage directly leaves it set, because the result is evaluated lazily; `run_stages` and `resume_stages` restore it.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import GRADES, SOURCE_WEIGHTS, read_documents, read_ratings
from skyledger.llm.frames import (
    WORD_PATTERN,
    repartition_small_input,
    materialize,
    text_bytes,
)
from skyledger.llm.minhash_dedup import drop_near_duplicates
from skyledger.llm.mixing import cycling_weights, plan_mix, explode_copies
from skyledger.llm.quality_classifier import fit_quality_model, grade_documents
from skyledger.llm.substring_dedup import remove_repeats
from skyledger.llm.tokenization import decode, encode
from skyledger.llm.vocabulary import Vocabulary
from skyledger.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds this limit, so leave headroom to stay within a 4 MB buffer.
_BATCH_BYTES = 3 << 20


class CompletedStage(NamedTuple):
    """Checkpoint metadata for a completed stage: its input path, Parquet output path and output row count."""

    name: str
    input: str
    output: str
    rows: int


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a limit is already configured.

    Spark's default batches can reach 64 MB. The JVM and each Python worker copy them off-heap, and both retain much
    of that memory during later stages.
    """
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY, spark.conf.get(ARROW_BATCH_BYTES_KEY, str(_BATCH_BYTES))
    )


@contextmanager
def _preserve_arrow_batch_config(spark: SparkSession) -> Iterator[None]:
    original_value = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def _pack_passthrough_columns(documents: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack the rest into a struct so that an operator cannot overwrite them."""
    passthrough_cols = [
        documents[f"`{name}`"]
        for name in documents.columns
        if name not in required_cols
    ]
    return repartition_small_input(documents).select(
        *required_cols, F.struct(*passthrough_cols).alias("others")
    )


def _unpack_passthrough_columns(
    packed_df: DataFrame, documents: DataFrame, *required_cols: str
) -> DataFrame:
    return packed_df.select(*required_cols, "others.*").select(
        *(f"`{name}`" for name in documents.columns)
    )


def keep_good_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality and empty documents with a classifier fitted on the rated documents in ``data_dir``."""
    _limit_arrow_batch_size(spark)
    model = fit_quality_model(
        read_documents(spark, data_dir), read_ratings(spark, data_dir), GRADES
    )
    return _unpack_passthrough_columns(
        grade_documents(_pack_passthrough_columns(documents, "text"), model).filter(
            "kept"
        ),
        documents,
        "text",
    )


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster linked by 80% overlap of five-word shingles."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(repartition_small_input(documents))


def cut_repeated_passages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen substrings of 100+ bytes, update ``n_chars``, and drop texts reduced to no words."""
    _limit_arrow_batch_size(spark)
    deduped_df = remove_repeats(_pack_passthrough_columns(documents, "doc_id", "text"))
    is_modified = F.col("n_removed") > 0
    filtered_df = deduped_df.filter(
        ~is_modified | F.col("kept_text").rlike(WORD_PATTERN)
    ).withColumn("text", F.col("kept_text"))
    if "n_chars" in documents.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        filtered_df = filtered_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(filtered_df, documents, "doc_id", "text")


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. An upsampled document has one row per copy, all with its original id."""
    required_cols = ("doc_id", "text", "source")
    mix_plan_df = plan_mix(
        _pack_passthrough_columns(documents, *required_cols),
        cycling_weights(SOURCE_WEIGHTS),
    )
    return _unpack_passthrough_columns(
        explode_copies(mix_plan_df), documents, *required_cols
    )


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the bytes)."""
    _limit_arrow_batch_size(spark)
    vocabulary = Vocabulary.load()
    packed_df = _pack_passthrough_columns(documents, "doc_id", "text")
    passthrough_cols = [
        name
        for name in packed_df.select("others.*").columns
        if name not in ("token_ids", "n_tokens", "round_trip")
    ]
    return decode(encode(packed_df, vocabulary), vocabulary).select(
        "doc_id",
        *(F.col("others")[name].alias(name) for name in passthrough_cols),
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_bytes()).alias("round_trip"),
    )


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run stages on the documents in ``data_dir``, materializing each result as Parquet in the shared directory."""
    documents = read_documents(spark, data_dir)
    for stage in stages:
        with _preserve_arrow_batch_config(spark):
            documents = materialize(stage(spark, documents, data_dir))
    return documents


def resume_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> list[CompletedStage]:
    """Run named stages like `run_stages`, but save their output under ``checkpoint_dir`` and skip completed stages.

    A stage is committed when its manifest is renamed into place, so a run can be restarted after failing at any point.
    Partial output is left behind and never read. Raises ``ValueError`` if a manifest records a different input path.
    Changes to the files in ``data_dir`` or to a stage's code are not detected and require a new ``checkpoint_dir``.
    """
    checkpoint_dir = checkpoint_dir.rstrip("/")
    input_path = data_dir.rstrip("/")
    documents = read_documents(spark, data_dir)
    existing_names = files.names_in(spark, checkpoint_dir)
    completed_stages = []
    for name, stage in stages:
        manifest_name = f"{name}.json"
        if manifest_name not in existing_names:
            output_path = f"{checkpoint_dir}/{name}-{uuid.uuid4().hex}"
            with _preserve_arrow_batch_config(spark):
                row_count = materialize(
                    stage(spark, documents, data_dir), path=output_path
                ).count()
            files.publish_text(
                spark,
                f"{checkpoint_dir}/{manifest_name}",
                json.dumps(
                    CompletedStage(name, input_path, output_path, row_count)._asdict()
                ),
            )
        manifest = CompletedStage(
            **json.loads(files.read_text(spark, f"{checkpoint_dir}/{manifest_name}"))
        )
        if manifest.input != input_path:
            raise ValueError(
                f"{checkpoint_dir} holds {name} of {manifest.input}, not of {input_path}"
            )
        completed_stages.append(manifest)
        documents = spark.read.parquet(manifest.output)
        input_path = manifest.output
    return completed_stages
