import duckdb
from pyspark.sql import functions as F

from stockloom.llm import queries
from stockloom.llm.line_spread import (
    WITHOUT_BOILERPLATE_SQL,
    drop_boilerplate,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_df,
    with_clashing_columns,
)

ROWS = [
    (1, "menu\nfirst\n\nmenu", "a"),
    (2, " menu\r\nsecond\nhouse style\n", "b"),
    (3, "house style\nmenu", "b"),
    (3, "house style\nmenu", "b"),
    (4, "house style\n\nMenu", "a"),
    (5, "menu\n ", None),
]


def test_removes_only_lines_meeting_min_sites(spark):
    docs_df = with_clashing_columns(make_df(spark, ROWS + EDGE_CASE_ROWS))
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    expected = [
        (1, "first\n", 2),
        (2, "second\nhouse style\n", 1),
        (3, "house style", 1),
        (3, "house style", 1),
        (4, "house style\n\nMenu", 0),
        (5, " ", 1),
    ]
    unchanged_rows = [(doc_id, text, 0) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "removed_lines"), expected + unchanged_rows
    )
    assert_columns_untouched(cleaned_df, docs_df)


def test_keep_first_preserves_first_document_and_drops_emptied_documents(spark):
    cleaned_df = drop_boilerplate(
        make_df(spark, ROWS + EDGE_CASE_ROWS[:2]), min_sites=3, keep_first=True
    )
    changed_rows = [
        (2, "second\nhouse style\n", "b"),
        (3, "house style", "b"),
        (3, "house style", "b"),
    ]
    assert_same_rows(cleaned_df, [ROWS[0], ROWS[4], *changed_rows, *EDGE_CASE_ROWS[:2]])


def test_threshold_is_exact_despite_sketch_error(spark):
    sites = F.explode(F.sequence(F.lit(1), "id")).alias("number")
    occurrences_df = spark.range(100, 500, 2).select(F.col("id").alias("line"), sites)
    lines_df = occurrences_df.selectExpr(
        "line", "xxhash64(line, number) AS site", "number AS row_key"
    )
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=300, sketch_bits=8
    )
    assert_same_rows(
        boilerplate_df.select("line"), [(line,) for line in range(300, 500, 2)]
    )


def test_empty_table(spark):
    assert remove_boilerplate(make_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(WITHOUT_BOILERPLATE_SQL).fetchall()
    assert sum(removed_lines for _, _, removed_lines in expected) > 100
    assert_same_rows(queries.without_boilerplate(spark, sample_dir), expected)
