import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from stockloom.sources.scratch import materialize
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_df,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_tables(spark, data_dir, documents=(), labels=(), benchmark=()):
    docs_df = with_clashing_columns(make_df(spark, documents)).withColumn(
        "n_chars", F.length("text")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    make_df(spark, benchmark, BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, f"{prose(n, 60 + 9 * n)}\nAccept all cookies", f"site{n % 6}")
        for n in range(30)
    ]
    low_quality_rows = [
        (n, prose(n).replace(" ", " $$ "), "site0") for n in range(100, 110)
    ]
    duplicate_rows = [(200, prose(3, 87).upper(), "site1")]
    contaminated_rows = [(300, f"{prose(300)} {prose('item', 30)}", "site2")]
    syndicated_rows = [(400 + n, prose("article"), f"site{n}") for n in range(6)]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 107)]
    rows = (
        clean_rows
        + low_quality_rows
        + duplicate_rows
        + contaminated_rows
        + syndicated_rows
        + EDGE_CASE_ROWS
    )
    docs_df = source_df = write_tables(
        spark, tmp_path, rows, labels, [(1, prose("item", 30)), (2, None)]
    )

    dropped_ids_by_stage = [
        {*range(100, 110), 9001, 9002, 9003, 9008},
        set(range(401, 406)),
        {200},
        {300},
    ]
    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == source_df.dtypes
        assert {
            doc_id
            for (doc_id,) in set(values(docs_df, "doc_id"))
            - set(values(output_df, "doc_id"))
        } == expected_dropped_ids
        docs_df = output_df
    assert values(docs_df.filter(F.col("text").contains("cookies")), "doc_id") == [(0,)]
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert docs_df.filter("doc_id = 9005").count() == 1

    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)))
    assert set(values(mixed_df, "doc_id", "text")) <= set(
        values(docs_df, "doc_id", "text")
    )
    assert set(values(mixed_df, "epoch")) == {(0,), (1,), (2,)}
    assert_columns_untouched(mixed_df, source_df)


def test_empty_tables(spark, tmp_path):
    docs_df = write_tables(spark, tmp_path)
    corpus_pipeline.main(["--data", str(tmp_path), "--out", f"{tmp_path}/mix"])
    mixed_df = spark.read.parquet(f"{tmp_path}/mix")
    assert mixed_df.isEmpty() and mixed_df.columns == [
        *docs_df.columns,
        "epoch",
        "word_offset",
    ]
