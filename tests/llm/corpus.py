"""Small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    computed row_key facts item turn label features words line site position size group fingerprint
    score kind value slice weight likelihoods kept
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]


def prose(seed, n_words=60):
    return " ".join(Random(seed).choices(VOCABULARY, k=n_words))


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def make_document_rows(texts, source="web"):
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def with_clashing_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def with_invalid_utf8(docs_df):
    """Corrupt document 0 so that its text starts with an invalid UTF-8 byte."""
    return docs_df.withColumn(
        "text", F.expr("if(doc_id = 0, concat(string(X'FF20'), text), text)")
    )


def assert_columns_untouched(result_df, docs_df, replaced=()):
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    preserved_columns = [name for name in CLASHING_COLUMNS if name not in replaced]
    assert {
        value for row in result_df.select(*preserved_columns).collect() for value in row
    } == {"mine"}


EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\n\x0b\x0c\r", "web"),
    (None, prose(9004), "news"),
    (None, None, None),
    (9005, prose(9005), "news"),
    (9005, prose(9005), "news"),
    (9006, prose(9006), "web"),
    (9006, prose(9007), "books"),
    (9008, "Ünï\u00a0cöde 😀 \x00 İstanbul\u2028x\x1fy 漢字", "books"),
    (-9009, prose(9009, 70_000), "books"),
]
