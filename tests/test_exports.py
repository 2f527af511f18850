"""Tests for reading CSV exports. All malformed lines are synthetic test data."""

import gzip

import pytest
from stockloom.schema import BRONZE_SCHEMA, EXPORT_HEADER
from stockloom.sources.landing import read_export_lines, read_inventory_csv
from tests.helpers import assert_same_rows, make_csv_line, make_observation, values


def make_lines_df(spark, lines, file_name="a.csv"):
    return spark.createDataFrame(
        [(file_name, line) for line in lines], "file_name string, line_text string"
    )


def test_file_name_is_top_level_landing_entry(spark, tmp_path):
    landing_dir = tmp_path / "land ing é"
    (landing_dir / "in parts").mkdir(parents=True)
    (landing_dir / "in parts" / "1.csv").write_text("part\n")
    (landing_dir / "a+b %é.csv").write_bytes(b"\xef\xbb\xbffirst\r\nsecond")
    (landing_dir / "packed.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    assert_same_rows(
        read_export_lines(spark, str(landing_dir)),
        [
            ("in parts", "part"),
            ("a+b %é.csv", "first"),
            ("a+b %é.csv", "second"),
            ("packed.csv.gz", "packed"),
        ],
    )
    single_file_df = read_export_lines(spark, str(landing_dir / "packed.csv.gz"))
    assert values(single_file_df) == [("packed.csv.gz", "packed")]


@pytest.mark.parametrize("infer_schema", [False, True])
def test_read_inventory_csv_parses_valid_export_to_bronze_schema(
    spark, tmp_path, infer_schema
):
    csv_path = tmp_path / "clean.csv"
    csv_path.write_text(
        "\n".join([EXPORT_HEADER, make_csv_line(category='"a, ""b"""')])
    )
    bronze_df = read_inventory_csv(spark, str(csv_path), infer_schema)
    assert bronze_df.schema == BRONZE_SCHEMA
    assert bronze_df.first().asDict() == make_observation(category='a, "b"')


def test_read_inventory_csv_rejects_reordered_columns(spark, tmp_path):
    csv_path = tmp_path / "swapped.csv"
    header = EXPORT_HEADER.replace("Store ID,Product ID", "Product ID,Store ID")
    csv_path.write_text("\n".join([header, make_csv_line()]))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_inventory_csv(spark, str(csv_path)).collect()
