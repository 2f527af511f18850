"""Queries that apply the corpus operators to a directory of ``<table>.parquet`` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.capture_index import find_captures, write_index
from stockloom.llm.decontamination import (
    to_completion_tasks,
    find_leaks,
    flag_contaminated,
)
from stockloom.llm.labelled import in_fold
from stockloom.llm.line_spread import remove_boilerplate
from stockloom.llm.mixing import assign_round_robin_weights, plan_mix
from stockloom.llm.pii import replace_pii
from stockloom.llm.quality_classifier import train_rule_ensemble, score_quality
from stockloom.llm.quality_rules import (
    REPORTED_COUNTS,
    evaluate_quality_rules,
    train_decision_list,
)
from stockloom.llm.simhash import near_duplicate_groups
from stockloom.llm.toxicity import train_toxicity_model, score_toxicity
from stockloom.llm.warc import read_records, write_archives
from stockloom.sources.scratch import create_scratch_folder

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
SURROGATE_KEY_SETTING = "spark.stockloom.surrogate.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and the ``quality`` or ``toxic`` column, aliased as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced, along with the replacement spans.

    Set the key in ``spark.stockloom.surrogate.secret``. The default key is public and only
    suitable for testing.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "public trial key").encode()
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    replaced = replace_pii(docs, key)
    return replaced.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base and learned quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    rules = train_decision_list(docs, read_labels(spark, sf_dir, "quality"))
    evaluated = evaluate_quality_rules(docs, rules)
    return evaluated.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rejected_by"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_rule_ensemble(
        docs, read_labels(spark, sf_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and return its records' metadata."""
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = create_scratch_folder(spark)
    write_index(write_archives(pages, archive_dir), archive_dir)
    records = read_records(find_captures(pages, archive_dir), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, in three epochs."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).report()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_labels(spark, sf_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their overlap."""
    docs = read_table(spark, sf_dir, "documents")
    items = to_completion_tasks(read_table(spark, sf_dir, "benchmark"))
    return flag_contaminated(docs, find_leaks(docs, items))


def without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    cleaned = remove_boilerplate(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")
