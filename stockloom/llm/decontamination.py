"""Detect benchmark items that have leaked into training documents.

Every passage of every document queries a BM25 index of the items. Each retrieved item is then
verified against the whole document by counting the question and answer words covered by matching
5-grams. Very short items must match in full. Case and punctuation are ignored.
The index is shipped to the executors, so leak detection does not shuffle document text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.bm25 import BlockMaxIndex, CollectionStats
from stockloom.llm.expressions import (
    decodable_text,
    join_on_row_key,
    row_key,
    text_or_empty,
    split_words,
)
from stockloom.llm.tokens import text_slices, tokenize, encode_words
from stockloom.operators.keyed import with_group_aggregates
from stockloom.operators.ordered import with_preceding_sums
from stockloom.sources.scratch import materialize

# Items are indexed in overlapping chunks, so any 13 consecutive item words contain a full chunk.
# Passages also overlap, so a chunk that occurs in a document is fully contained in some passage.
CHUNK_WORDS = 10
CHUNK_STRIDE = 4
PASSAGE_STRIDE = 64
NGRAM_SIZE = 5
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying an item as leaked.

    A passage must reach a ``min_score`` fraction of an item chunk's BM25 score against itself. The
    document must then contain ``verbatim_words`` consecutive words of the item, or a
    ``min_overlap`` fraction and at least ``min_words`` of its question, its answer or both. Items
    with fewer words must match in full as a contiguous sequence.
    """

    min_score: float = 0.7
    min_overlap: float = 0.5
    min_words: int = 8
    verbatim_words: int = 13

    def run_words(self, item_length: int) -> int:
        """Return the n-gram size used to match an item; a short item is a single n-gram."""
        return (
            item_length if item_length < max(self.min_words, NGRAM_SIZE) else NGRAM_SIZE
        )

    def overlaps(
        self, ngram_matches: np.ndarray, ngram_size: int, question_length: int
    ) -> tuple[float, float] | None:
        """Return question and answer overlap ratios from an n-gram match mask; None if no leak."""
        covered = np.convolve(ngram_matches, np.ones(ngram_size)) > 0
        question, answer = np.split(covered, [question_length])
        longest_run = (
            np.diff(np.flatnonzero(np.r_[True, ~ngram_matches, True])).max() - 1
        )
        is_leaked = longest_run + ngram_size - 1 >= self.verbatim_words or any(
            part.sum()
            >= max(self.min_overlap * len(part), min(self.min_words, len(covered)))
            for part in (question, answer, covered)
        )
        return (
            tuple(p.sum() / max(len(p), 1) for p in (question, answer))
            if is_leaked
            else None
        )


@dataclass(frozen=True)
class ChunkStats:
    """Benchmark chunk count, mean chunk length and per-word document frequency (``holders``)."""

    size: int
    mean_length: float
    words: pa.Table

    def by_term(self, vocabulary: pa.Array) -> CollectionStats:
        """Return these statistics indexed by term id, i.e. position in ``vocabulary``."""
        indices = pc.index_in(
            vocabulary, self.words["word"].combine_chunks().cast(pa.string())
        )
        doc_freqs = self.words["holders"].take(indices).to_numpy()
        return CollectionStats(self.size, self.mean_length, doc_freqs)


class ItemIndex:
    """A BM25 index over a table of ``item_id``, ``question`` and ``answer``."""

    def __init__(
        self,
        items: pa.Table,
        thresholds: LeakThresholds,
        chunk_stats: ChunkStats | None = None,
    ) -> None:
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        words = _tokenize_items(questions, answers)
        self.limits = thresholds
        self.item_ids = items["item_id"].combine_chunks()
        self.question_lengths = tokenize(questions).value_lengths().to_numpy()
        self.vocabulary = pc.unique(words.values)
        self.terms, self.offsets = encode_words(words, self.vocabulary)

        chunks = [
            (item_idx, self.terms[start : min(start + CHUNK_WORDS, item_end)])
            for item_idx, (item_start, item_end) in enumerate(pairwise(self.offsets))
            if item_end > item_start
            for start in _chunk_starts(item_start, item_end)
        ]
        self.piece_items = np.array([item_idx for item_idx, _ in chunks], np.int64)
        self.postings = None
        if chunks:
            chunk_ids = np.repeat(
                np.arange(len(chunks)), [len(chunk) for _, chunk in chunks]
            )
            chunk_terms = np.concatenate([chunk for _, chunk in chunks])
            global_stats = chunk_stats.by_term(self.vocabulary) if chunk_stats else None
            self.postings = BlockMaxIndex.build(
                chunk_ids, chunk_terms, thresholds.min_score, global_stats
            )

    def retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Map each document to the items retrieved by its passages, with their best scores."""
        doc_lengths = np.diff(offsets)
        passage_counts = -(-doc_lengths // PASSAGE_STRIDE)
        passage_to_doc = np.repeat(np.arange(len(doc_lengths)), passage_counts)
        in_vocab_positions = np.flatnonzero(terms < len(self.vocabulary))
        doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)[
            in_vocab_positions
        ]
        passage_in_doc, offset_in_passage = np.divmod(
            in_vocab_positions - offsets[doc_indices], PASSAGE_STRIDE
        )
        passage_ids = (np.cumsum(passage_counts) - passage_counts)[
            doc_indices
        ] + passage_in_doc
        overlaps_previous = (passage_in_doc > 0) & (offset_in_passage < CHUNK_WORDS - 1)
        query_ids = np.r_[passage_ids, passage_ids[overlaps_previous] - 1]
        query_terms = terms[
            np.r_[in_vocab_positions, in_vocab_positions[overlaps_previous]]
        ]

        candidates = defaultdict(dict)
        for hit_queries, hit_chunks, scores in self.postings.search(
            query_ids, query_terms
        ):
            hits = passage_to_doc[hit_queries], self.piece_items[hit_chunks], scores
            for doc_idx, item_idx, score in zip(*(column.tolist() for column in hits)):
                candidates[doc_idx][item_idx] = max(
                    score, candidates[doc_idx].get(item_idx, 0.0)
                )
        return candidates

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the document index, item index, score and both overlaps of each verified leak."""
        if self.postings is None:
            return
        terms, offsets = encode_words(tokenize(texts), self.vocabulary)
        for doc_idx, scores in self.retrieve(terms, offsets).items():
            doc_terms = terms[offsets[doc_idx] : offsets[doc_idx + 1]]
            ngrams_by_size = {}
            for item_idx, score in scores.items():
                item_terms = self.terms[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ]
                n = self.limits.run_words(len(item_terms))
                if n not in ngrams_by_size:
                    ngrams_by_size[n] = set(_iter_ngrams(doc_terms, n))
                matches = np.fromiter(
                    map(ngrams_by_size[n].__contains__, _iter_ngrams(item_terms, n)),
                    bool,
                )
                if not matches.any():
                    continue
                if overlaps := self.limits.overlaps(
                    matches, n, self.question_lengths[item_idx]
                ):
                    yield doc_idx, item_idx, round(score, 6), *overlaps


def _tokenize_items(questions: pa.Array, answers: pa.Array) -> pa.ListArray:
    return tokenize(pc.binary_join_element_wise(questions, answers, " "))


def _chunk_starts(start: int, end: int) -> list[int]:
    last_start = max(end - CHUNK_WORDS, start)
    return [*range(start, last_start, CHUNK_STRIDE), last_start]


def _iter_ngrams(terms: np.ndarray, n: int) -> Iterator[tuple[int, ...]]:
    sequence = terms.tolist()
    return zip(*(sequence[i:] for i in range(n)))


def to_completion_tasks(benchmark: DataFrame) -> DataFrame:
    """Convert free-form ``text`` items to completion tasks, using the last third as the answer."""
    words = F.col("words")
    question_length = F.size(words) - F.floor(F.size(words) / 3).cast("int")
    return benchmark.select(
        "item_id", split_words(text_or_empty()).alias("words")
    ).select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def _iter_shard_stats(items: DataFrame, shards: range) -> Iterator[ChunkStats]:
    """Yield benchmark-wide statistics for each ``shard``, restricted to that shard's vocabulary."""

    def chunk_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized_items = _tokenize_items(
                batch["question"], batch["answer"]
            ).to_pylist()
            chunks = [
                {"shard": shard, "words": words[start : start + CHUNK_WORDS]}
                for shard, words in zip(batch["shard"].to_pylist(), tokenized_items)
                if words
                for start in _chunk_starts(0, len(words))
            ]
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)

    chunks = materialize(
        items.mapInArrow(chunk_items, "shard long, words array<string>")
    )
    num_chunks, mean_length = chunks.agg(F.count("*"), F.avg(F.size("words"))).first()
    chunk_words = chunks.select(
        "shard", F.explode(F.array_distinct("words")).alias("word")
    )
    shard_counts = chunk_words.groupBy("shard", "word").count()
    doc_freqs = materialize(
        with_group_aggregates(shard_counts, ["word"], holders=F.sum("count"))
    )
    for shard in shards:
        yield ChunkStats(
            num_chunks, mean_length, doc_freqs.filter(F.col("shard") == shard).toArrow()
        )


def _search_documents(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds,
    chunk_stats: ChunkStats | None,
) -> DataFrame:
    index = ItemIndex(items.toArrow(), thresholds, chunk_stats)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            if leaks := list(index.leaks(rows["text"])):
                doc_indices, item_indices, *metrics = map(pa.array, zip(*leaks))
                columns = [
                    rows["row_key"].take(doc_indices),
                    index.item_ids.take(item_indices),
                    *metrics,
                ]
                yield pa.record_batch(columns, ["row_key", "item_id", *_METRIC_COLUMNS])

    keyed_docs = docs.select(row_key().alias("row_key"), decodable_text())
    schema = keyed_docs.select("row_key").schema.add(
        "item_id", items.schema["item_id"].dataType
    )
    for name in _METRIC_COLUMNS:
        schema = schema.add(name, "double")
    return materialize(keyed_docs.mapInArrow(search_partition, schema))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_index_chars: int = 10_000_000,
) -> DataFrame:
    """Return ``row_key``, ``item_id``, ``score`` and both overlaps for each document-item leak.

    ``items`` has ``item_id``, ``question`` and ``answer``. Null questions and answers are treated
    as empty, items are deduplicated, and an empty benchmark produces no leaks. Each index holds up
    to ``max_index_chars`` characters plus at most one more item. Larger benchmarks are sharded,
    with one corpus scan per shard. All shards use benchmark-wide term statistics, so
    ``max_index_chars`` affects only the cost.
    """
    text_cols = [text_or_empty(name).alias(name) for name in ("question", "answer")]
    distinct_items = items.select("item_id", *text_cols).distinct()
    item_chars = F.length("question") + F.length("answer") + 1
    sharded_items = with_preceding_sums(
        distinct_items, [], ["item_id", "question", "answer"], before=item_chars
    )
    sharded_items = sharded_items.withColumn(
        "shard", F.floor(F.col("before") / max_index_chars)
    )
    shards = range((sharded_items.agg(F.max("shard")).first()[0] or 0) + 1)
    # A single index covers the whole benchmark, so its own statistics are already global.
    shard_stats = (
        _iter_shard_stats(sharded_items, shards) if len(shards) > 1 else [None]
    )
    shard_leaks = (
        _search_documents(
            docs, sharded_items.filter(F.col("shard") == shard), thresholds, chunk_stats
        )
        for shard, chunk_stats in zip(shards, shard_stats)
    )
    return reduce(DataFrame.unionByName, shard_leaks)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and maximum metrics for every row.

    Clean, empty or null texts have no items and metrics of 0. Null item ids are omitted. Duplicate
    rows each get a result, other columns are ignored, and empty input produces empty output.
    """
    leaks_by_doc = leaks.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in _METRIC_COLUMNS),
    )
    joined = docs.select(row_key().alias("row_key")).join(
        leaks_by_doc, "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id",
        F.col("score").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in _METRIC_COLUMNS),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that contain a leak, leaving the schema unchanged."""
    return join_on_row_key(docs, leaks, "left_anti")[0]
