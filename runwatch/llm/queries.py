"""Per-document reports that run each operator with its standard settings on a corpus directory.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. Texts
and spans are reported as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm import secret_scan
from runwatch.llm.columns import null_to_empty
from runwatch.llm.decontamination import find_leaks, split_items
from runwatch.llm.html_extraction import extract_main_text
from runwatch.llm.jaccard_join import jaccard_join
from runwatch.llm.language import identify_languages, learn_profiles
from runwatch.llm.mixing import compute_source_mix
from runwatch.llm.quality import evaluate_document_quality
from runwatch.llm.sharding import shuffle_into_shards
from runwatch.llm.suffix_dedup import remove_repeats
from runwatch.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_on_documents,
)

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return train_on_documents(docs, labels.filter(~_in_fold(0, of=5)))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 100-byte substrings."""
    return remove_repeats(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, corpus_dir, "labels"))
    ).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_structs(F.col("spans"), "start", "end").alias("spans"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    mix = compute_source_mix(
        read_corpus_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using ``source`` as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_results = evaluate_document_quality(
        read_corpus_table(spark, corpus_dir, "documents"), host="source"
    )
    return quality_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_rate"
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, corpus_dir, "documents"))


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    items = split_items(read_corpus_table(spark, corpus_dir, "benchmark"))
    return find_leaks(read_corpus_table(spark, corpus_dir, "documents"), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        _format_structs(F.col("leaks"), "item_id").alias("items"),
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the secrets in each document, both pattern matches and random-looking tokens."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    samples = secret_scan.generate_synthetic_samples(spark).unionByName(
        secret_scan.extract_corpus_samples(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secret_scan.find_secrets(docs, secret_scan.train_scanner(samples)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ],
        F.sha2(
            _format_structs(
                filter_spans(*secret_scan.SECRET_PATTERNS), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and holding out the rest."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle, with a size and checksum for auditing."""
    content = null_to_empty("text").cast("binary")
    size = (F.length(content).cast("long") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = shuffle_into_shards(
        read_corpus_table(spark, corpus_dir, "documents"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id", size, checksum, balance_strategy, "shard", "slot", grown_shard
    )


def _in_fold(fold_index: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold_index)


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and structs with commas."""
    return F.array_join(
        F.transform(
            structs, lambda struct: F.concat_ws(":", *[struct[f] for f in fields])
        ),
        ",",
    )
