"""Pipeline that turns raw documents into shuffled training shards.

The pipeline filters toxic documents, removes near duplicates, and drops documents that contain benchmark
items. The remainder is resampled by source weight, which repeats some rows, and shuffled into shards.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages handle edge cases as documented by their
operators, pass extra columns through, and return an empty result for empty input.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from runwatch.llm.decontamination import drop_leaks, split_items
from runwatch.llm.jaccard_join import drop_near_duplicates
from runwatch.llm.mixing import resample_documents
from runwatch.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    fit_toxicity_model,
)
from runwatch.llm.sharding import shuffle_into_shards, write_shards
from runwatch.llm.toxicity import drop_toxic
from runwatch.session import build_session
from runwatch.storage.files import find_paths
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data. Null and empty texts are kept."""
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Identical rows are deduplicated too, and all texts with no words count as a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, split_items(read_corpus_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, with at most three copies of a row. Null counts as a separate source."""
    return resample_documents(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Duplicate rows get distinct slots."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared scratch directory.

    A stage's output is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in intermediate_stages:
            previous_docs, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return snapshot_to_parquet(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work`` and skip stages that are already complete.

    Use a separate directory for each input. Checkpoints are never deleted, and partial writes are ignored.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        success_glob = f"{work}/{name}/attempt-*/_SUCCESS"
        if not find_paths(spark, success_glob):
            writer = stage(spark, docs, sf_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(f"{work}/{name}/attempt-{uuid.uuid4().hex}")
        docs = spark.read.parquet(
            min(find_paths(spark, success_glob)).removesuffix("/_SUCCESS")
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn a folder of raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, so that a stopped job can go on",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    write_shards(
        (
            run_with_checkpoints(spark, args.data, args.work)
            if args.work
            else run(spark, args.data)
        ),
        args.output,
    )


if __name__ == "__main__":
    main()
