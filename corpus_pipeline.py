"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory, which contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the document schema.

The quality and secret stages are evaluated lazily, when their output is written. When called outside ``run``, they
therefore leave a small Arrow batch size set on the session, unless one is already configured. Results are unaffected.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.corpus import (
    SMALL_BATCH_CONFIG,
    set_default_small_batches,
    read_corpus,
    read_documents,
)
from tickpulse.llm.decontamination import drop_contaminated
from tickpulse.llm.jaccard import drop_near_duplicates
from tickpulse.llm.packing import pack_documents
from tickpulse.llm.quality import (
    keep_good_documents,
    train_quality_model,
    load_training_labels,
)
from tickpulse.llm.secret_scan import redact_secrets
from tickpulse.session import briefly_set, build_session
from tickpulse.workspace import resolve_job_folder, materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier and drop documents scoring below 0.7. Drops all documents if there are no labels."""
    set_default_small_batches(spark)
    return keep_good_documents(
        docs, train_quality_model(docs, load_training_labels(spark, data_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each connected component of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty documents are retained."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` (null for null text). No documents are dropped."""
    set_default_small_batches(spark)
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, treating null text as empty. Returns one row per document piece."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each output under its stage name in ``output_dir`` (a shared directory by default)."""
    output_dir = resolve_job_folder(spark, output_dir)
    docs = read_documents(spark, data_dir)
    with briefly_set(spark, *SMALL_BATCH_CONFIG):
        for name, stage in STAGES:
            docs = materialize_to_parquet(
                stage(spark, docs, data_dir), f"{output_dir}/{name}"
            )
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
