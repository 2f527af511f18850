"""A BM25 inverted index that answers threshold queries with block-max WAND (Ding and Suel, 2011).

Posting blocks cover fixed entry ranges, and the threshold is constant during a search. Ranges can
therefore be searched independently, vectorized across all queries in a batch. A query visits only
the ranges in which one of its terms is essential, so the long posting lists of common terms are
never scanned in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stockloom.llm.tokens import batch_by_size

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4
LANES_AT_ONCE = 2**13

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _find_matching_indices(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``probe_keys`` and ``sorted_keys`` for every pair of equal keys."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, side="right") - starts
    probe_idx = np.repeat(np.arange(len(probe_keys)), counts)
    return probe_idx, (starts - np.cumsum(counts) + counts)[probe_idx] + np.arange(
        len(probe_idx)
    )


def _segmented_cumsum_upper_bound(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at ``starts``, plus an epsilon to cover rounding error."""
    sums = np.cumsum(values)
    offsets = sums[starts] - values[starts]
    return sums - np.repeat(offsets, np.diff(starts, append=len(values))) + 1e-6


@dataclass(frozen=True)
class CollectionStats:
    """Entry count, mean entry length and per-term document frequency (``holders``)."""

    size: int
    mean_length: float
    holders: np.ndarray


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index with postings sorted by ``term * span + entry`` and blocks by range.

    An impact is a term's BM25 weight normalized by its entry's total weight, so a query containing
    every term of an entry scores 1. A term is essential to a range if, in any entry of that range,
    its impact plus those of all lower-impact terms reaches the threshold.
    """

    threshold: float
    span: int
    posting_keys: np.ndarray
    impacts: np.ndarray
    block_ranges: np.ndarray
    block_starts: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray
    essential_terms: np.ndarray
    essential_ranges: np.ndarray

    @classmethod
    def build(
        cls,
        entry_ids: np.ndarray,
        term_ids: np.ndarray,
        threshold: float,
        stats: CollectionStats | None = None,
    ) -> "BlockMaxIndex":
        """Build an index from non-empty parallel arrays with each token's entry id and term id.

        When indexing part of a collection, pass the full collection's ``stats`` for term weighting.
        """
        lengths = np.bincount(entry_ids)
        span = -(-len(lengths) // BLOCK_ENTRIES) * BLOCK_ENTRIES
        keys, term_freqs = np.unique(term_ids * span + entry_ids, return_counts=True)
        term, entry = np.divmod(keys, span)
        stats = stats or CollectionStats(
            len(lengths), lengths.mean(), np.bincount(term)
        )
        doc_freqs = stats.holders[term]
        idf = np.log1p((stats.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths[entry] / stats.mean_length)
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        impacts = weights / np.bincount(entry, weights)[entry]

        impact_order = np.lexsort((impacts, entry))
        upper_bounds = _segmented_cumsum_upper_bound(
            impacts[impact_order], _find_run_starts(entry[impact_order])
        )
        essential_blocks = np.unique(
            keys[impact_order[upper_bounds >= threshold]] // BLOCK_ENTRIES
        )
        starts = _find_run_starts(keys // BLOCK_ENTRIES)
        range_order = np.argsort(entry[starts] // BLOCK_ENTRIES, kind="stable")
        return cls(
            threshold=threshold,
            span=span,
            posting_keys=keys,
            impacts=impacts,
            block_ranges=entry[starts][range_order] // BLOCK_ENTRIES,
            block_starts=starts[range_order],
            block_ends=np.r_[starts[1:], len(keys)][range_order],
            block_maxima=np.maximum.reduceat(impacts, starts)[range_order],
            essential_terms=essential_blocks // (span // BLOCK_ENTRIES),
            essential_ranges=essential_blocks % (span // BLOCK_ENTRIES),
        )

    def search(self, query_ids: np.ndarray, term_ids: np.ndarray) -> Iterator[Hits]:
        """Yield arrays of query ids, entry ids and scores for all hits at or above the threshold.

        The arguments are parallel arrays with each query token's query id and term id.
        """
        n_terms = max(term_ids.max(initial=0), self.posting_keys[-1] // self.span) + 1
        query_keys = np.sort(query_ids * n_terms + term_ids)
        query_keys = query_keys[_find_run_starts(query_keys)]
        query_ids, term_ids = np.divmod(query_keys, n_terms)
        range_counts = np.bincount(self.essential_terms, minlength=n_terms)[term_ids]
        for batch in batch_by_size(np.bincount(query_ids, range_counts), LANES_AT_ONCE):
            batch_slice = slice(*np.searchsorted(query_ids, [batch.start, batch.stop]))
            candidates = batch_slice.start + np.flatnonzero(range_counts[batch_slice])
            candidate_idx, essential_idx = _find_matching_indices(
                self.essential_terms, term_ids[candidates]
            )
            lane_keys = (
                query_ids[candidates[candidate_idx]] * self.span
                + self.essential_ranges[essential_idx]
            )
            lane_queries, lane_ranges = np.divmod(np.unique(lane_keys), self.span)

            lanes, blocks = _find_matching_indices(self.block_ranges, lane_ranges)
            block_terms = self.posting_keys[self.block_starts[blocks]] // self.span
            matched, _ = _find_matching_indices(
                query_keys[batch_slice], lane_queries[lanes] * n_terms + block_terms
            )
            lanes, blocks = lanes[matched], blocks[matched]
            is_active = (
                np.bincount(lanes, self.block_maxima[blocks]) >= self.threshold
            )[lanes]
            for lane, entry, score in self._wand(lanes[is_active], blocks[is_active]):
                yield lane_queries[lane], entry, score

    def _wand(self, lanes: np.ndarray, blocks: np.ndarray) -> Iterator[Hits]:
        """Run WAND in every lane, where a lane is one query's cursors within one entry range.

        The pivot is the first entry at which the cumulative block maxima of the cursors reach the
        threshold. It is scored if no cursor is behind it; otherwise lagging cursors advance to it.
        """
        cursors = self.block_starts[blocks]
        while len(lanes):
            entry_ids = self.posting_keys[cursors] % self.span
            order = np.argsort(lanes * self.span + entry_ids)
            lanes, blocks, cursors, entry_ids = (
                column[order] for column in (lanes, blocks, cursors, entry_ids)
            )
            lane_starts = _find_run_starts(lanes)
            lane_sizes = np.diff(lane_starts, append=len(lanes))
            meets_threshold = (
                _segmented_cumsum_upper_bound(self.block_maxima[blocks], lane_starts)
                >= self.threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entry_ids, self.span), lane_starts
            )

            is_aligned = entry_ids[lane_starts] == pivots
            targets = np.repeat(pivots + is_aligned, lane_sizes)
            to_advance = entry_ids < targets
            scores = np.add.reduceat(self.impacts[cursors] * to_advance, lane_starts)
            is_hit = is_aligned & (scores >= self.threshold)
            yield lanes[lane_starts[is_hit]], pivots[is_hit], scores[is_hit]

            is_active = targets < self.span
            to_advance = np.flatnonzero(to_advance & is_active)
            target_keys = (
                self.posting_keys[cursors[to_advance]]
                + (targets - entry_ids)[to_advance]
            )
            cursors[to_advance] = np.searchsorted(self.posting_keys, target_keys)
            remaining = np.flatnonzero(is_active & (cursors < self.block_ends[blocks]))
            lanes, blocks, cursors = (
                lanes[remaining],
                blocks[remaining],
                cursors[remaining],
            )
