"""Removing boilerplate: lines that many different sites print.

A site may repeat a line at will; only the number of distinct sites counts. Lines are compared by a
64-bit hash, without their outer white space. Everything runs in built-in functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.expressions import bind_once, join_on_row_key, row_key
from stockloom.operators.keyed import null_safe_join
from stockloom.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 10
SKETCH_SHARDS = 16
# An estimate this many standard errors from the threshold is trusted without an exact count.
SKETCH_ERROR_MULTIPLIER = 6
_WHITE_SPACE = " \t\n\v\f\r"

WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, line, position, trim(line, '{_WHITE_SPACE}') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= {MIN_SITES}
        AS boilerplate
    FROM lines
)
SELECT
    doc_id,
    CASE WHEN text IS NOT NULL THEN
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT boilerplate), '')
    END AS text,
    count(*) FILTER (boilerplate) AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
"""


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """One narrow row for each line that is not blank."""
    keys = row_key().alias("row_key"), F.xxhash64(site).alias("site")
    split = docs.select(*keys, F.split("text", "\n").alias("all"))
    lines = split.select(
        "row_key", "site", F.posexplode_outer("all").alias("position", "line")
    )
    content = F.btrim("line", F.lit(_WHITE_SPACE))
    return lines.filter(content != "").withColumn("line", F.xxhash64(content))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Each ``line`` hash that has ``min_sites`` distinct sites, with its smallest ``first_row``.

    Sketches are merged in two levels, so that no task receives all those of a line that is
    everywhere. Only lines estimated near the threshold are counted exactly, and those have few
    sites.
    """
    shard = F.pmod("site", F.lit(SKETCH_SHARDS))
    partial = lines.groupBy("line", shard).agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sketch"),
        F.min("row_key").alias("first_row"),
    )
    estimates = partial.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"),
        F.min("first_row").alias("first_row"),
    )
    margin = math.ceil(
        min_sites * SKETCH_ERROR_MULTIPLIER * 1.04 / math.sqrt(2**sketch_bits)
    )
    suspects = materialize(estimates.filter(F.col("sites") >= min_sites - margin))

    certain = F.col("sites") >= min_sites + margin
    doubtful = suspects.filter(~certain)
    sightings = null_safe_join(lines, doubtful, ["line"], "left_semi").select(
        "line", "site"
    )
    confirmed = (
        sightings.distinct().groupBy("line").count().filter(F.col("count") >= min_sites)
    )
    widespread = suspects.filter(certain).unionByName(
        doubtful.join(confirmed, "line", "left_semi")
    )
    return widespread.select("line", "first_row")


def _remove_lines(text: Column, positions: Column) -> Column:
    def rest(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(staying, lambda at: lines[at]), "\n")

    return F.when(positions.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), rest)
    )


def _strip_boilerplate_lines(
    docs: DataFrame, site: str, min_sites: int, keep_first: bool
) -> tuple[DataFrame, str]:
    lines = materialize(_explode_lines(docs, site))
    removals = null_safe_join(
        lines, materialize(find_boilerplate_lines(lines, min_sites)), ["line"]
    )
    if keep_first:
        removals = removals.filter(F.col("row_key") != F.col("first_row"))
    positions = removals.groupBy("row_key").agg(
        F.collect_set("position").alias("positions")
    )
    joined, removed = join_on_row_key(docs, materialize(positions), "left")
    text = _remove_lines(F.col("text"), F.col(removed).positions)
    return joined.withColumn("text", text), removed


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Every row, its ``text`` without the lines of ``min_sites`` sites, and ``removed_lines``.

    Blank lines stay, a null text stays null, and all null sites count as one. With ``keep_first``,
    the document with the smallest id keeps the line, so a widely copied article survives once.
    Repeated rows are cleaned alike and add no site, other columns pass through, and no rows give
    none.
    """
    cleaned, removed = _strip_boilerplate_lines(docs, site, min_sites, keep_first)
    count = F.coalesce(F.array_size(F.col(removed).positions), F.lit(0))
    return cleaned.withColumn("removed_lines", count.cast("long")).drop(removed)


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """As ``remove_boilerplate``, but with no new column and without the rows that it empties."""
    cleaned, removed = _strip_boilerplate_lines(docs, site, min_sites, keep_first)
    has_content = F.btrim("text", F.lit(_WHITE_SPACE)) != ""
    return cleaned.filter(F.col(removed).isNull() | has_content).drop(removed)
