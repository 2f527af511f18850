"""Score text likelihood under per-class interpolated bigram models stored as DataFrames.

The model tables are unbounded in size. If they fit in a task's memory, texts are scored in a
single scan. Otherwise the tables are split into factors that fit, with one scan per factor and
the same result. Neither path shuffles the words of the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.expressions import (
    decodable_text,
    join_on_row_key,
    row_key,
    unique_column_name,
)
from stockloom.llm.tokens import text_slices, tokenize
from stockloom.operators.keyed import null_safe_join
from stockloom.operators.shapes import union_by_name
from stockloom.sources.scratch import materialize

# Special tokens for start of text and out-of-vocabulary words. Neither can collide with a word.
START_TOKEN = "^"
UNKNOWN_TOKEN = "?"
STEM_LENGTH = 5
MAX_BROADCAST_BYTES = 32 * 2**20
_STEM_MARKER = "*"
_ROW_BYTES = 64
# Per-word overhead in a lookup: a string offset and an index into the parameter arrays.
_WORD_BYTES = 8
# Factors smaller than this do not justify a separate scan.
_MIN_FACTOR_BYTES = 2**14


def stem(word: Column) -> Column:
    """Return the stem token shared by all out-of-vocabulary words with this word's prefix."""
    return F.concat(F.substring(word, 1, STEM_LENGTH), F.lit(_STEM_MARKER))


def vocab_entry_stem(entry: Column) -> Column:
    """Return the stem of a vocabulary entry, leaving existing stems unchanged."""
    return stem(F.substring_index(entry, _STEM_MARKER, 1))


def previous_words() -> Column:
    """Return the token preceding each element of ``words``, beginning with ``START_TOKEN``."""
    return F.slice(F.array_prepend("words", START_TOKEN), 1, F.size("words")).alias(
        "previous"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a table's size as its string bytes plus a fixed overhead per row."""
    lengths = (F.octet_length(name) for name, dtype in df.dtypes if dtype == "string")
    return df.agg(F.sum(sum(lengths, F.lit(_ROW_BYTES)))).first()[0] or 0


@dataclass(frozen=True)
class BigramModels:
    """Per-class bigram models, where ``P(w | v) = bigram(v, w) + rest(v) * unigram(w)``.

    ``words`` has one row per vocabulary ``word`` or stem, plus ``START_TOKEN`` and
    ``UNKNOWN_TOKEN``, with the unigram probability in ``<class>`` and the backoff weight in
    ``rest_<class>``. ``bigrams`` has ``previous``, ``word`` and one column per class. Both tokens
    are in the vocabulary, and ``previous`` is never a stem.
    """

    classes: tuple[str, ...]
    words: DataFrame
    bigrams: DataFrame


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and each input row's index into them."""
    row_type = pa.binary(matrix[0].nbytes)
    n_cols = matrix.shape[1]
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, pa.py_buffer(matrix)])
    encoded = rows.dictionary_encode()
    distinct = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), matrix.dtype)
    return distinct.reshape(-1, n_cols), encoded.indices.to_numpy()


class BigramLookup:
    """Size-checked models collected into arrays with one row per class, for use on executors.

    Most words of equal frequency share the same parameters, so parameters are deduplicated.
    """

    def __init__(self, models: BigramModels) -> None:
        classes = models.classes
        words = models.words.toArrow()
        bigrams = models.bigrams.toArrow()
        self.vocabulary = words["word"].combine_chunks().cast(pa.string())
        self.start, self.unknown = (
            self.vocabulary.index(token).as_py()
            for token in (START_TOKEN, UNKNOWN_TOKEN)
        )
        param_cols = [*classes, *(f"rest_{name}" for name in classes)]
        params, self.kinds = _distinct_rows(
            np.column_stack([words[c].to_numpy() for c in param_cols])
        )
        self.unigrams, self.rests = np.split(params.T.copy(), 2)
        self.bigrams = np.array([bigrams[name].to_numpy() for name in classes], float)
        token_ids = (
            pc.index_in(bigrams[c], self.vocabulary) for c in ("previous", "word")
        )
        self.bigram_keys = pa.array(
            self._keys(*(ids.to_numpy().astype(np.int64) for ids in token_ids))
        )

    def _keys(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return prev_ids * len(self.vocabulary) + word_ids

    def probabilities(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each word given the previous word."""
        probs = self.rests.take(self.kinds[prev_ids], axis=1)
        probs *= self.unigrams.take(self.kinds[word_ids], axis=1)
        bigram_idx = (
            pc.index_in(self._keys(prev_ids, word_ids), self.bigram_keys)
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(bigram_idx >= 0)
        probs[:, matched] += self.bigrams[:, bigram_idx[matched]]
        return probs

    def _places(self, words: pa.Array, default_id: int) -> np.ndarray:
        """Return each word's vocabulary id. The vocabulary is the probe side, so needs no hash table."""
        encoded = words.dictionary_encode()
        dictionary_idx = (
            pc.index_in(self.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        )
        matched_ids = np.flatnonzero(dictionary_idx >= 0)
        vocab_ids = np.full(len(encoded.dictionary), default_id, np.int64)
        vocab_ids[dictionary_idx[matched_ids]] = matched_ids
        return vocab_ids[encoded.indices.to_numpy()]

    def ids(self, words: pa.Array) -> np.ndarray:
        """Map words to vocabulary ids, falling back to the stem and then to ``UNKNOWN_TOKEN``."""
        ids = self._places(words, -1)
        oov_idx = np.flatnonzero(ids < 0)
        prefixes = pc.utf8_slice_codeunits(words.take(oov_idx), 0, STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, _STEM_MARKER, "")
        ids[oov_idx] = self._places(stems, self.unknown)
        return ids

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood per word for each class; 0 if it has no words."""
        batches = (tokenize(texts[batch_slice]) for batch_slice in text_slices(texts))
        encoded = [
            (words.values.dictionary_encode(), np.array(words.offsets))
            for words in batches
        ]
        # Each lookup hashes the whole vocabulary, so do a single lookup for all batches.
        ids = self.ids(pa.concat_arrays([words.dictionary for words, _ in encoded]))
        means = []
        for words, offsets in encoded:
            means.append(self._means(ids[words.indices.to_numpy()], offsets))
            ids = ids[len(words.dictionary) :]
        return np.hstack(means)

    def _means(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        starts = offsets[:-1][lengths > 0]
        prev_ids = np.roll(word_ids, 1)
        prev_ids[starts] = self.start
        sums = np.zeros((len(self.unigrams), len(lengths)))
        log_probs = np.log(self.probabilities(prev_ids, word_ids))
        sums[:, lengths > 0] = np.add.reduceat(log_probs, starts, axis=1)
        return sums / np.maximum(lengths, 1)


def _score_with_lookup(models: BigramModels) -> Column:
    lookup = BigramLookup(models)
    classes = models.classes

    @F.arrow_udf(", ".join(f"{name} double" for name in classes))
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(lookup.mean_log_likelihoods(texts)), classes
        )

    return score_texts(decodable_text())


def _estimate_lookup_bytes(models: BigramModels) -> int:
    """Estimate the size of the models as a ``BigramLookup``."""
    vocab_bytes = models.words.agg(F.sum(F.octet_length("word") + _WORD_BYTES)).first()[
        0
    ]
    params_df = models.words.drop("word").distinct()
    return (
        vocab_bytes
        + estimate_size_bytes(params_df)
        + estimate_size_bytes(models.bigrams)
    )


def _factorize_models(models: BigramModels, n_factors: int) -> Iterator[BigramModels]:
    """Yield smaller models with the same schema whose probabilities multiply to the original's.

    ``P(w | v)`` is ``rest(v) * (bigram(v, w) / rest(v) + unigram(w))``. Words are hash-partitioned
    by stem. Each of the two terms comes from its word's factor and is 1 in all others. To achieve
    this, unigrams in every factor but the first are divided by the ``UNKNOWN_TOKEN`` unigram.
    """
    classes = models.classes
    backoff_cols = [f"rest_{name}" for name in models.classes]
    unknown_row = models.words.filter(F.col("word") == UNKNOWN_TOKEN).first()
    contexts_df = models.words.select(F.col("word").alias("previous"), *backoff_cols)
    joined_df = materialize(null_safe_join(models.bigrams, contexts_df, ["previous"]))
    special_tokens_df = models.words.filter(
        F.col("word").isin(START_TOKEN, UNKNOWN_TOKEN)
    ).select("word")

    def assign_factor(column: str) -> Column:
        return F.pmod(F.xxhash64(vocab_entry_stem(F.col(column))), F.lit(n_factors))

    for factor_id in range(n_factors):
        scaled_cols = {
            name: F.col(name) / (unknown_row[name] if factor_id else 1.0)
            for name in classes
        }
        context_in_factor = assign_factor("previous") == factor_id
        bigram_cols = {
            n: F.col(n) / F.when(context_in_factor, 1.0).otherwise(F.col(f"rest_{n}"))
            for n in classes
        }
        bigrams_df = (
            joined_df.filter(assign_factor("word") == factor_id)
            .withColumns(bigram_cols)
            .drop(*backoff_cols)
        )
        placeholders_df = (
            special_tokens_df.union(bigrams_df.select("previous"))
            .filter(assign_factor("word") != factor_id)
            .distinct()
        )
        neutral_cols = {n: F.lit(unknown_row[n]) for n in classes} | dict.fromkeys(
            backoff_cols, F.lit(1.0)
        )
        words_df = models.words.filter(assign_factor("word") == factor_id).unionByName(
            placeholders_df.withColumns(neutral_cols)
        )
        yield BigramModels(
            classes,
            words_df.withColumns(scaled_cols),
            bigrams_df.withColumns(scaled_cols),
        )


def _score_with_factors(
    docs: DataFrame, models: BigramModels, n_factors: int
) -> DataFrame:
    """Return ``row_key`` and per-class mean log-likelihoods, loading one factor at a time."""
    partial_scores_df = union_by_name(
        materialize(
            docs.select(
                row_key().alias("row_key"), _score_with_lookup(factor).alias("term")
            )
        )
        for factor in _factorize_models(models, n_factors)
    )
    # Duplicate rows repeat every term equally often, so avg * n_factors avoids double counting.
    sum_exprs = (
        (F.avg(F.col("term")[name]) * n_factors).alias(name) for name in models.classes
    )
    return partial_scores_df.groupBy("row_key").agg(*sum_exprs)


def with_log_likelihoods(
    docs: DataFrame,
    models: BigramModels,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[DataFrame, str]:
    """Add a uniquely named struct column with each class's mean log-likelihood per word.

    Returns the DataFrame and the column name. Texts with no words score 0.
    ``max_broadcast_bytes`` affects performance only.
    """
    lookup_bytes = _estimate_lookup_bytes(models)
    if lookup_bytes <= max_broadcast_bytes:
        output_col = unique_column_name(docs, "likelihoods")
        return docs.withColumn(output_col, _score_with_lookup(models)), output_col
    n_factors = math.ceil(lookup_bytes / max(max_broadcast_bytes, _MIN_FACTOR_BYTES))
    return join_on_row_key(docs, _score_with_factors(docs, models, n_factors), "left")
