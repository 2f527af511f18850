"""Toxicity scoring using the likelihood ratio of toxic and ordinary Kneser-Ney bigram models.

Each class's model interpolates three levels, where ``rest`` is the backoff weight::

    P(w | v) = max(count(v w) - D, 0) / count(v .)  +  rest(v) * P(w)
    P(w)     = max(contexts(w) - D, 0) / bigram types  +  rest * shared(w)

Class-specific counts are kept for distinctive words and bigrams, whose frequencies differ
significantly between classes, and for non-rare bigrams that end in a distinctive word. All other
probability mass backs off to counts pooled over both classes. Sampling noise in rare n-grams, which
would otherwise dominate the signal, thus cancels out of the ratio. Each n-gram is counted once per
document, and near-duplicates with the same label count as a single document.

Rare words pool their counts under their stem (a short prefix). This lets inflected forms of an
insult share statistics, and lets the model generalize to unseen forms.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.bigram_models import (
    MAX_BROADCAST_BYTES,
    START_TOKEN,
    UNKNOWN_TOKEN,
    BigramModels,
    estimate_size_bytes,
    vocab_entry_stem,
    previous_words,
    stem,
    with_log_likelihoods,
)
from stockloom.llm.expressions import ratio_or_zero, sigmoid
from stockloom.llm.labelled import sample_labelled_texts
from stockloom.llm.near_copies import (
    group_near_duplicate_examples,
    explode_distinct_per_group,
)
from stockloom.operators.keyed import null_safe_join, prefilter_by_key, with_may_match
from stockloom.sources.scratch import materialize

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
MIN_WORD_COUNT = 5
MIN_BIGRAM_COUNT = 3
# Minimum G statistic and log rate ratio, by document frequency, for a distinctive word or bigram.
MIN_G_STATISTIC = 15.0
MIN_LOG_RATIO = 2.0
# Scores are normalized to this text length, in words.
STANDARD_LENGTH = 300
_SKETCH_ERROR = 0.01
_HASH_BLOCKS = 4096


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the prior log-odds of a toxic label in the training data."""

    language: BigramModels
    prior_log_odds: float


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(CLASSES)
    ]


def _class_proportions(word_counts: DataFrame) -> dict[str, float]:
    ordinary, toxic = (
        total or 0 for total in word_counts.agg(*map(F.sum, CLASSES)).first()
    )
    toxic_proportion = (toxic + 0.5) / (ordinary + toxic + 1)
    return {"ordinary": 1 - toxic_proportion, "toxic": toxic_proportion}


def _g_statistic(proportions: dict[str, float]) -> Column:
    """Compute the G statistic of a row's class counts against the expected proportions.

    Returns 0 if the absolute log rate ratio is below ``MIN_LOG_RATIO``.
    """
    pooled = F.col("ordinary") + F.col("toxic")
    log_likelihood_ratio = sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (pooled * expected))
        for name, expected in proportions.items()
    )
    ordinary, toxic = (
        F.col(name) / expected + 0.5 for name, expected in proportions.items()
    )
    return F.when(
        F.abs(F.log(toxic / ordinary)) >= MIN_LOG_RATIO, 2 * log_likelihood_ratio
    ).otherwise(0.0)


def _build_vocab_entries(word_counts: DataFrame, is_distinctive: Column) -> DataFrame:
    """Build the vocabulary (``word``, ``pooled``, ``stands_out``), grouping rare words by stem."""
    word = F.col("word")
    pooled = F.col("ordinary") + F.col("toxic")
    entry = F.when(is_distinctive | (pooled >= MIN_WORD_COUNT), word).otherwise(
        stem(word)
    )
    entries = word_counts.groupBy(entry.alias("word")).agg(
        *(F.sum(n).alias(n) for n in CLASSES)
    )
    return entries.select(
        "word", pooled.alias("pooled"), is_distinctive.alias("stands_out")
    )


def _estimate_distinct_bigrams(sample: DataFrame) -> dict[str, float]:
    """Estimate the distinct bigram count per class with a sketch that is independent of row order.

    A safety margin keeps the estimate above the true count, so some backoff mass always remains.
    """
    bigrams = sample.select("label", F.inline(F.arrays_zip(previous_words(), "words")))
    estimate = F.approx_count_distinct(F.xxhash64("previous", "words"), _SKETCH_ERROR)
    estimates = bigrams.groupBy("label").agg(estimate * 1.05 + 1)
    return dict.fromkeys(CLASSES, 1) | {
        CLASSES[label]: n for label, n in estimates.collect()
    }


def _extract_bigrams(sample: DataFrame) -> DataFrame:
    """Return ``label``, ``previous`` and ``word`` for each distinct bigram per document or group."""
    bigrams = F.zip_with(previous_words(), "words", lambda v, w: F.concat_ws(" ", v, w))
    return explode_distinct_per_group(sample, bigrams, "pair").select(
        "label",
        F.substring_index("pair", " ", 1).alias("previous"),
        F.substring_index("pair", " ", -1).alias("word"),
    )


def _flag_candidate_pairs(
    pairs: DataFrame, sample: DataFrame, proportions: dict[str, float]
) -> DataFrame:
    """Add ``may_match``, which is false only for pairs that are too rare to be distinctive.

    Most pairs would miss the threshold even if all their occurrences were in one class, and counting
    short hashes detects this with a much smaller shuffle. Near-duplicates, shared stems and
    collisions can only increase a hash's count, so there are no false negatives.
    """
    pair_hash = F.hash("previous", stem(F.col("word")))
    hash_key = {
        "block": F.pmod(pair_hash, F.lit(_HASH_BLOCKS)),
        "slot": F.shiftright(pair_hash, 16).cast("short"),
    }
    occurrences = _extract_bigrams(
        sample.withColumn("group", F.lit(None).cast("long"))
    ).withColumns(hash_key)
    blocks = occurrences.groupBy("label", "block").agg(
        F.sort_array(F.collect_list("slot")).alias("slots")
    )

    min_counts = (
        math.ceil(MIN_G_STATISTIC / (-2 * math.log(proportions[name])))
        for name in CLASSES
    )
    lookahead = F.get(
        F.array(*(F.lit(min(count - 1, 2**30)) for count in min_counts)), "label"
    )
    frequent_slots = F.filter(
        "slots", lambda slot, i: slot == F.get("slots", i + lookahead)
    )
    hashes = blocks.select(
        "block", F.explode(F.array_distinct(frequent_slots)).alias("slot")
    )
    return with_may_match(
        pairs.withColumns(hash_key), materialize(hashes), list(hash_key)
    ).drop(*hash_key)


def _count_word_pairs(
    sample: DataFrame, entries: DataFrame, proportions: dict[str, float]
) -> DataFrame:
    """Count (``previous``, ``word``) pairs per class.

    ``word`` is null unless the word or the pair may be distinctive. Individual occurrences are only
    checked against bounded-size bitmaps, so they are partially aggregated before any shuffle.
    """
    word = F.col("word")
    occurrences = _flag_candidate_pairs(_extract_bigrams(sample), sample, proportions)
    occurrences = occurrences.withColumnRenamed("may_match", "frequent").withColumn(
        "family", stem(word)
    )
    distinctive_stems = entries.filter("stands_out").select(
        vocab_entry_stem(word).alias("family")
    )
    flagged = with_may_match(occurrences, distinctive_stems, ["family"])
    candidate = F.when(F.col("frequent") | F.col("may_match"), word)
    return flagged.groupBy("previous", candidate.alias("word")).agg(*_class_counts())


def _count_bigrams(
    pair_counts: DataFrame,
    entries: DataFrame,
    is_distinctive: Column,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Count bigrams per class, with ``word`` mapped to its vocabulary entry.

    Keeps only bigrams that are distinctive or that end in a distinctive entry.
    """
    word = F.col("word")
    is_distinctive_word = F.col("stands_out")
    vocab = entries.select("word", "stands_out")
    lookups = vocab, vocab.filter(is_distinctive_word)
    can_broadcast = estimate_size_bytes(entries) <= max_broadcast_bytes
    vocab, distinctive_vocab = map(F.broadcast, lookups) if can_broadcast else lookups

    joined = null_safe_join(
        pair_counts.filter(word.isNotNull()), vocab, ["word"], "left"
    )
    entry = F.when(is_distinctive_word.isNull(), stem(word)).otherwise(word)
    bigram_counts = (
        joined.filter(
            is_distinctive_word.isNull() | is_distinctive_word | is_distinctive
        )
        .groupBy("previous", entry.alias("word"))
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )
    flagged = null_safe_join(bigram_counts, distinctive_vocab, ["word"], "left")
    return flagged.filter(is_distinctive_word | is_distinctive).drop("stands_out")


def _discounted_probability(class_name: str, total: Column) -> Column:
    return ratio_or_zero(
        F.greatest(F.col(class_name) - DISCOUNT, F.lit(0.0)), total
    ).alias(class_name)


def _class_specific_unigrams(
    bigram_counts: DataFrame, entries: DataFrame, n_bigram_types: dict[str, float]
) -> DataFrame:
    """Compute each distinctive word's discounted continuation probability, with no count cutoff."""
    context_counts = (
        bigram_counts.join(entries.filter("stands_out"), "word", "left_semi")
        .groupBy("word")
        .agg(*(F.count_if(F.col(name) > 0).alias(name) for name in CLASSES))
    )
    return context_counts.select(
        "word",
        *(
            _discounted_probability(name, F.lit(n_bigram_types[name]))
            for name in CLASSES
        ),
    )


def _class_specific_bigrams(
    bigram_counts: DataFrame,
    pair_counts: DataFrame,
    vocab: DataFrame,
    is_distinctive: Column,
) -> DataFrame:
    """Compute discounted probabilities for common or distinctive bigrams.

    Bigrams whose ``previous`` word is out of vocabulary are dropped.
    """
    is_common = F.col("ordinary") + F.col("toxic") >= MIN_BIGRAM_COUNT
    selected_bigrams = bigram_counts.filter(is_common | is_distinctive)
    context_totals = (
        prefilter_by_key(pair_counts, selected_bigrams, ["previous"])
        .groupBy("previous")
        .agg(*(F.sum(name).alias(f"all_{name}") for name in CLASSES))
        .join(vocab.select(F.col("word").alias("previous")), "previous", "left_semi")
    )
    probabilities = (
        _discounted_probability(name, F.col(f"all_{name}")) for name in CLASSES
    )
    return null_safe_join(selected_bigrams, context_totals, ["previous"]).select(
        "previous", "word", *probabilities
    )


def _interpolate_unigrams(
    vocab: DataFrame, class_unigrams: DataFrame, bigrams: DataFrame
) -> DataFrame:
    """Interpolate class unigrams with the pooled counts and add each entry's backoff weights."""
    shared_count = F.when(F.col("toxic").isNull(), F.col("pooled")).otherwise(DISCOUNT)
    terms = (
        vocab.join(class_unigrams, "word", "left")
        .withColumn("shared", shared_count)
        .fillna(0.0, CLASSES)
    )
    totals = terms.agg(
        *(F.sum(name).alias(name) for name in ("shared", *CLASSES))
    ).first()
    backoff_prob = F.col("shared") / totals["shared"]
    unigrams = (
        (F.col(name) + (1 - totals[name]) * backoff_prob).alias(name)
        for name in CLASSES
    )
    backoff_weights = bigrams.groupBy(F.col("previous").alias("word")).agg(
        *((1 - F.sum(name)).alias(f"rest_{name}") for name in CLASSES)
    )
    return (
        terms.select("word", *unigrams)
        .join(backoff_weights, "word", "left")
        .fillna(1.0)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 1_000_000,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_labelled`` documents from ``labels(doc_id, label)``, where 1 is toxic.

    Exact and near-duplicates are counted once per label. The vocabulary is not capped, since the
    models are stored as scratch tables; ``max_broadcast_bytes`` only affects performance. If either
    class has no examples, no word is distinctive and every text is scored with the smoothed
    proportion of toxic labels.
    """
    sample = group_near_duplicate_examples(
        sample_labelled_texts(docs, labels, max_labelled)
    )
    distinct_examples = explode_distinct_per_group(
        sample, F.array(F.lit(START_TOKEN)), "start"
    )
    n_ordinary, n_toxic = distinct_examples.agg(*_class_counts()).first()

    occurrences = explode_distinct_per_group(sample, F.col("words"), "word")
    word_counts = materialize(occurrences.groupBy("word").agg(*_class_counts()))
    proportions = _class_proportions(word_counts)
    is_distinctive = _g_statistic(proportions) >= MIN_G_STATISTIC
    entries = materialize(_build_vocab_entries(word_counts, is_distinctive))
    pair_counts = materialize(_count_word_pairs(sample, entries, proportions))
    bigram_counts = materialize(
        _count_bigrams(pair_counts, entries, is_distinctive, max_broadcast_bytes)
    )

    special_tokens = F.create_map(
        *map(F.lit, (START_TOKEN, 0.0, UNKNOWN_TOKEN, DISCOUNT))
    )
    vocab = entries.select("word", "pooled").union(
        docs.sparkSession.tvf.explode(special_tokens)
    )
    class_unigrams = materialize(
        _class_specific_unigrams(
            bigram_counts, entries, _estimate_distinct_bigrams(sample)
        )
    )
    bigrams = materialize(
        _class_specific_bigrams(bigram_counts, pair_counts, vocab, is_distinctive)
    )
    language_models = BigramModels(
        CLASSES,
        materialize(_interpolate_unigrams(vocab, class_unigrams, bigrams)),
        bigrams,
    )
    return ToxicityModel(language_models, math.log((n_toxic + 0.5) / (n_ordinary + 1)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the toxicity probability (``score``) and each class's per-word log-likelihood.

    Null texts and texts with no words get log-likelihoods of 0, so their score is the prior. Each
    row is scored independently on its full text, regardless of ID, and other columns pass through.
    A model larger than ``max_broadcast_bytes`` is broadcast in shards, with one scan per shard.
    """
    scored, likelihoods_col = with_log_likelihoods(
        docs, model.language, max_broadcast_bytes
    )
    ordinary, toxic = (F.col(likelihoods_col)[label] for label in CLASSES)
    output_columns = {
        "score": sigmoid(model.prior_log_odds + STANDARD_LENGTH * (toxic - ordinary)),
        "toxic_log_likelihood": toxic,
        "ordinary_log_likelihood": ordinary,
    }
    return scored.withColumns(output_columns).drop(likelihoods_col)
