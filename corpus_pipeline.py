"""Convert raw documents to training tokens: filter, deduplicate documents and passages, mix sources, and tokenize."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import stages
from skyledger.session import build_session

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("minhash_near_dedup", stages.keep_one_of_each_group),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return token IDs, one row per sampled document copy."""
    return stages.run_stages(spark, [stage for _, stage in STAGES], sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory, and print each stage's row count and output table."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; give it again to resume",
    )
    args = parser.parse_args(argv)
    for stage in stages.resume_stages(build_session(), STAGES, args.data, args.output):
        print(stage.name, stage.rows, stage.output, sep="\t")


if __name__ == "__main__":
    main()
