"""Build a training mix from raw documents in five stages.

Each stage consumes the previous stage's output. The first four preserve the input columns, and all
handle null, empty and duplicate rows as documented by their operators in ``stockloom.llm``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.decontamination import (
    to_completion_tasks,
    drop_contaminated,
    find_leaks,
)
from stockloom.llm.line_spread import drop_boilerplate
from stockloom.llm.mixing import assign_round_robin_weights, plan_mix
from stockloom.llm.quality_rules import drop_rejected, train_decision_list
from stockloom.llm.queries import SOURCE_WEIGHT_CYCLE, read_labels, read_table
from stockloom.llm.simhash import drop_near_duplicates
from stockloom.session import build_session
from stockloom.sources.scratch import create_scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned rules, including empty and null texts."""
    return drop_rejected(
        docs, train_decision_list(docs, read_labels(spark, sf_dir, "quality"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, drop emptied documents, and recompute ``n_chars``.

    Each such line is kept in one document so that a widely copied article is not lost entirely.
    """
    cleaned_df = drop_boilerplate(docs, keep_first=True)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, linked within Hamming distance 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_df = to_completion_tasks(read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, find_leaks(docs, benchmark_df))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the mix. Read the rows in ``word_offset`` order."""
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).documents()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data folder and write the mix sorted by ``word_offset``."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder to write the mix to, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.data).orderBy("word_offset").write.parquet(args.out)


if __name__ == "__main__":
    main()
