"""Replace PII with surrogates that are consistent across a corpus.

All mentions of an entity get the same surrogate, which never collides with another entity's or with
a real value found in the corpus. An entity's first candidate is derived from the secret key, so
tasks can compute it independently. Only the few entities that need a different surrogate have to be
joined back to their documents.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockloom.llm.expressions import decodable_text, join_on_row_key, row_key
from stockloom.llm.pii_detection import PiiDetector, Mention
from stockloom.llm.pii_surrogates import generate_surrogate, apply_original_format
from stockloom.operators.keyed import null_safe_join, upsert_by_key
from stockloom.sources.scratch import materialize

MAX_ATTEMPTS = 64
_ENTITY_KEY = ["kind", "value"]
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _scan_mentions(
    texts: pa.Array, detector: PiiDetector
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield ``(index, text, mentions)`` for each text that contains PII."""
    for i in pc.indices_nonzero(
        pc.match_substring_regex(texts, detector.trigger)
    ).to_pylist():
        text = texts[i].as_py()
        if mentions := detector.mentions(text):
            yield i, text, mentions


def find_entities(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``row_key``, ``kind`` and normalised ``value`` for each distinct entity in a row."""

    def extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = _scan_mentions(batch["text"], detector)
            if entities := {
                (i, m.kind, m.value) for i, _, mentions in scanned for m in mentions
            }:
                row_indices, kinds, values = map(pa.array, zip(*sorted(entities)))
                columns = [batch["row_key"].take(row_indices), kinds, values]
                yield pa.record_batch(columns, ["row_key", *_ENTITY_KEY])

    keyed_docs = docs.select(row_key().alias("row_key"), decodable_text())
    schema = (
        keyed_docs.select("row_key").schema.add("kind", "string").add("value", "string")
    )
    return keyed_docs.mapInArrow(extract_entities, schema)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return each entity's ``kind``, ``value``, unique ``surrogate`` and successful ``attempt``.

    A candidate is rejected if it equals a real value or is already assigned. If several entities
    get the same candidate, it goes to the smallest entity key and the others retry. Raises
    ``RuntimeError`` if an entity has no unused surrogate after ``MAX_ATTEMPTS`` attempts.
    """

    @F.arrow_udf("string")
    def generate(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = materialize(entities.select(*_ENTITY_KEY).distinct())
    reserved = pending.select(F.col("value").alias("surrogate"))
    assigned = None
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", generate(*_ENTITY_KEY, F.lit(attempt))
        )
        unused = candidates.join(reserved, "surrogate", "left_anti")
        deduped = unused.groupBy("surrogate").agg(
            F.min(F.struct(*_ENTITY_KEY)).alias("entity")
        )
        accepted = materialize(
            deduped.select("entity.*", "surrogate", F.lit(attempt).alias("attempt"))
        )
        assigned = accepted if assigned is None else assigned.unionByName(accepted)
        reserved = reserved.unionByName(accepted.select("surrogate"))
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _get_surrogate_overrides(assigned: DataFrame) -> DataFrame:
    """Return the entities that do not use their first candidate, with their final ``surrogate``.

    This covers collisions as well as given names of unknown gender, such as those after "Dr.". If
    such a name appears in the corpus with exactly one gender, both are treated as one entity.
    """
    gendered = assigned.where(F.col("kind").isin("female_name", "male_name")).groupBy(
        "value"
    )
    counts = gendered.agg(
        F.count("*").alias("genders"), F.min("surrogate").alias("surrogate")
    )
    neutral = (
        counts.where("genders = 1")
        .withColumn("kind", F.lit("neutral_name"))
        .drop("genders")
    )
    return upsert_by_key(
        assigned.where("attempt > 0").drop("attempt"), neutral, _ENTITY_KEY
    )


def _replace_mentions(
    text: str, mentions: list[Mention], key: bytes, overrides: dict
) -> dict:
    parts, spans, cursor, output_len = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = overrides.get((kind, value)) or generate_surrogate(key, kind, value)
        replacement = apply_original_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        output_len += start - cursor + len(replacement)
        spans.append(
            {"start": output_len - len(replacement), "end": output_len, "kind": kind}
        )
        cursor = end
    return {"text": "".join([*parts, text[cursor:]]), "spans": spans}


def replace_pii(
    docs: DataFrame, key: bytes, detector: PiiDetector | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add their output ``spans``, in code points.

    Texts without mentions, including empty and null ones, are unchanged and have no spans. Rows
    with null or duplicate ids are processed normally, other columns pass through, and empty input
    gives empty output. Anyone with the key can test guesses of the original values, and the scratch
    folder contains those values while the job runs.
    """
    detector = detector or PiiDetector()

    @F.arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array, row_overrides: pa.Array) -> pa.Array:
        results = [{"text": None, "spans": []}] * len(texts)
        for i, text, mentions in _scan_mentions(texts, detector):
            entries = row_overrides[i].as_py() or ()
            lookup = {
                (entry["kind"], entry["value"]): entry["surrogate"] for entry in entries
            }
            results[i] = _replace_mentions(text, mentions, key, lookup)
        return pa.array(results, _REWRITE_RESULT_TYPE)

    entities = materialize(find_entities(docs, detector))
    entity_overrides = _get_surrogate_overrides(assign_surrogates(entities, key))
    by_doc = null_safe_join(entities, entity_overrides, _ENTITY_KEY).groupBy("row_key")
    doc_overrides = by_doc.agg(
        F.collect_set(F.struct(*_ENTITY_KEY, "surrogate")).alias("redrawn")
    )
    joined, temp_col = join_on_row_key(docs, materialize(doc_overrides), "left")
    rewritten = joined.withColumn(
        temp_col, rewrite(decodable_text(), F.col(temp_col).redrawn)
    )
    output_cols = {
        "text": F.coalesce(F.col(temp_col).text, "text"),
        "spans": F.col(temp_col).spans,
    }
    return rewritten.withColumns(output_cols).drop(temp_col)
