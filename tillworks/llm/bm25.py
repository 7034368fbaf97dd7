"""A BM25 inverted index that uses block-max WAND to retrieve all entries meeting a score threshold.

The traversal follows Ding and Suel (2011). It is vectorized over the cursors of all queries in a
batch, so interpreter overhead is paid once per step rather than once per cursor.
"""

import numpy as np

from tillworks.llm.words import RaggedArray, run_start_mask

_K1, _B = 1.2, 0.75

# Scores are fixed-point integers at this scale, so sums do not depend on how queries are batched.
FULL_SCORE = 1 << 24


class BlockMaxIndex:
    """An inverted index over ``entries``, which are non-empty rows of term IDs.

    Each entry's weights are normalized so that a query with all its terms scores ``FULL_SCORE``,
    making one threshold comparable across entry lengths. Posting lists are sorted by ascending
    total entry weight, so the largest normalized weights come first and the upper bounds decrease
    as the cursors advance.
    """

    def __init__(
        self,
        entries: RaggedArray,
        idf: np.ndarray,
        mean_length: float,
        block_size: int = 8,
    ):
        self._end = len(entries.lengths)
        term_entry_keys = self._key(entries.values, entries.row_numbers())
        keys, term_freqs = np.unique(term_entry_keys, return_counts=True)
        term_ids, entry_ids = np.divmod(keys, self._end + 1)
        length_norms = _K1 * (1 - _B + _B * entries.lengths[entry_ids] / mean_length)
        weights = idf[term_ids] * term_freqs * (_K1 + 1) / (term_freqs + length_norms)
        entry_totals = np.bincount(entry_ids, weights)
        impacts = np.ceil(FULL_SCORE * weights / entry_totals[entry_ids])
        self._given_as = np.argsort(entry_totals, kind="stable")
        keys = self._key(term_ids, np.argsort(self._given_as)[entry_ids])

        # Terminate each posting list with a zero-weight sentinel past the last entry.
        all_term_ids = np.arange(len(idf))
        self._keys = np.sort(np.concatenate([keys, self._key(all_term_ids, self._end)]))
        self._impact = np.zeros(len(self._keys), np.int64)
        self._impact[np.searchsorted(self._keys, keys)] = impacts
        self._term, self._entry = np.divmod(self._keys, self._end + 1)
        self._first = np.searchsorted(self._keys, self._key(all_term_ids, 0))

        # Compute the suffix maximum of the weights in each posting list. Subtracting a per-term
        # offset keeps later lists from affecting the result.
        term_offsets = 2 * FULL_SCORE * self._term
        self._rest_max = (
            np.maximum.accumulate((self._impact - term_offsets)[::-1])[::-1]
            + term_offsets
        )

        positions = np.arange(len(self._keys)) - self._first[self._term]
        is_block_start = positions % block_size == 0
        self._block_of = np.cumsum(is_block_start) - 1
        self._block_start = np.flatnonzero(is_block_start)
        self._block_max = np.maximum.reduceat(self._impact, self._block_start)
        self._block_last = np.maximum.reduceat(self._keys, self._block_start)
        self._strides = [
            1 << bit for bit in reversed(range((block_size - 1).bit_length()))
        ]

    def weights(self, entry_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return each (entry, term) pair's score contribution. The term must occur in the entry."""
        keys = self._key(term_ids, np.argsort(self._given_as)[entry_ids])
        return self._impact[np.searchsorted(self._keys, keys)]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query, entry, score) row for every score of at least ``threshold``.

        Queries are passed as distinct (query ID, term ID) pairs. ``threshold`` must be positive.
        """
        hits = [np.empty((0, 3), np.int64)]
        cursors = self._first[term_ids]
        while len(query_ids):
            query_ids, cursors, pivots = self._find_pivots(
                query_ids, cursors, threshold
            )
            if len(query_ids):
                hits.append(self._advance(query_ids, cursors, pivots, threshold))
            is_active = self._entry[cursors] < self._end
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return np.concatenate(hits)

    def _find_pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple:
        """Sort each query's cursors and find its pivot, the first entry whose score upper bound
        meets the threshold. Queries without a pivot are exhausted and are dropped."""
        order = np.argsort(self._key(query_ids, self._entry[cursors]), kind="stable")
        query_ids = query_ids[order]
        cursors = cursors[order]
        starts, group_ids = _group_cursors_by_query(query_ids)
        max_impacts = self._rest_max[cursors]
        upper_bounds = np.cumsum(max_impacts)
        upper_bounds -= (upper_bounds[starts] - max_impacts[starts])[group_ids]
        candidates = np.where(
            upper_bounds >= threshold, self._entry[cursors], self._end
        )
        pivots = np.minimum.reduceat(candidates, starts)[group_ids]
        has_pivot = pivots < self._end
        return query_ids[has_pivot], cursors[has_pivot], pivots[has_pivot]

    def _advance(
        self,
        query_ids: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Score pivots that pass the block-max check and advance the leading cursors in place."""
        entry_ids = self._entry[cursors]
        is_leading = entry_ids <= pivots
        next_entry_ids = np.minimum.reduceat(
            np.where(is_leading, self._end, entry_ids),
            _group_cursors_by_query(query_ids)[0],
        )
        query_ids = query_ids[is_leading]
        lead_cursors = cursors[is_leading]
        pivots = pivots[is_leading]
        starts, group_ids = _group_cursors_by_query(query_ids)

        base_keys = self._key(self._term[lead_cursors], 0)
        blocks = self._find_block(self._block_of[lead_cursors], base_keys + pivots)
        is_candidate = np.add.reduceat(self._block_max[blocks], starts) >= threshold

        # If the block-max check fails, nothing can match until a block ends or the next cursor's
        # entry is reached, so skip ahead.
        block_ends = (
            np.minimum.reduceat(self._block_last[blocks] - base_keys, starts) + 1
        )
        targets = np.where(
            is_candidate, pivots[starts], np.minimum(block_ends, next_entry_ids)
        )
        target_keys = base_keys + targets[group_ids]
        postings = self._find_posting(
            self._find_block(blocks, target_keys), target_keys
        )
        is_scored = is_candidate[group_ids] & (self._keys[postings] == target_keys)
        scores = np.add.reduceat(self._impact[postings] * is_scored, starts)
        cursors[is_leading] = postings + is_scored
        hits = np.column_stack(
            [query_ids[starts], self._given_as[pivots[starts]], scores]
        )
        return hits[scores >= threshold]

    def _find_block(self, blocks: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
        """Seek to the first block ending at or after each key, usually the current or next one."""
        blocks = blocks + (self._block_last[blocks] < target_keys)
        unresolved = np.flatnonzero(self._block_last[blocks] < target_keys)
        blocks[unresolved] = np.searchsorted(self._block_last, target_keys[unresolved])
        return blocks

    def _find_posting(self, blocks: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
        """Binary search each block for the first posting at or after its target key."""
        postings = self._block_start[blocks]
        for stride in self._strides:
            postings += stride * (
                self._keys.take(postings + (stride - 1), mode="clip") < target_keys
            )
        return postings

    def _key(self, major: np.ndarray, entry_ids: np.ndarray | int) -> np.ndarray:
        return major.astype(np.int64, copy=False) * (self._end + 1) + entry_ids


def _group_cursors_by_query(query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each query's cursors and the group index of each cursor."""
    is_group_start = run_start_mask(query_ids)
    return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1
