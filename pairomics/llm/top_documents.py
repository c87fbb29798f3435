"""Top-k retrieval for one query over one index segment, using hybrid TAAT/DAAT evaluation.

Short posting lists are summed term-at-a-time (TAAT) into accumulators. The accumulators then act as
one more posting list, whose upper bound is exact and much tighter than the sum of its terms' bounds,
in a document-at-a-time (DAAT) traversal that skips through the long lists (Fontoura et al., 2011).
The traversal uses MaxScore (Turtle and Flood, 1995).
"""

import heapq
from bisect import bisect_left
from itertools import accumulate

import numpy as np

_END_SENTINEL = 2**31 - 1


class ScoredPostingList:
    """Ascending, sentinel-terminated ``docs``, their positive ``scores`` and the score upper ``bound``."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray) -> None:
        self.docs = np.append(docs, np.int32(_END_SENTINEL))
        self.scores = scores
        self.bound = int(scores.max(initial=0))


def top_documents(
    short_lists: list[ScoredPostingList],
    long_lists: list[ScoredPostingList],
    n_docs: int,
    k: int,
    min_score: int = 1,
) -> list[tuple[int, int]]:
    """Return up to ``k`` top (document, total score) pairs that score at least ``min_score``.

    Ties are broken by the lower document number.
    """
    accumulators = np.zeros(n_docs, np.int64)
    for postings in short_lists:
        accumulators[postings.docs[:-1]] += postings.scores
    # Long lists can only increase a score, so the k-th highest accumulator is a safe initial threshold.
    threshold = max(
        int(np.partition(accumulators, -k)[-k]) if n_docs >= k else 0, min_score
    )
    candidates = np.flatnonzero(
        accumulators
        >= max(threshold - sum(postings.bound for postings in long_lists), 1)
    )
    return _max_score_top_k(
        [*long_lists, ScoredPostingList(candidates, accumulators[candidates])],
        threshold,
        k,
    )


def _max_score_top_k(
    posting_lists: list[ScoredPostingList], threshold: int, k: int
) -> list[tuple[int, int]]:
    """Run MaxScore: essential lists generate candidates, and non-essential lists skip ahead to them."""
    posting_lists = sorted(posting_lists, key=lambda postings: postings.bound)
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    docs = [memoryview(postings.docs) for postings in posting_lists]
    scores = [memoryview(postings.scores) for postings in posting_lists]
    cursors, heap = [0] * len(posting_lists), []
    while True:
        first_essential = bisect_left(cumulative_bounds, threshold)
        doc = min(
            [docs[i][cursors[i]] for i in range(first_essential, len(posting_lists))],
            default=_END_SENTINEL,
        )
        if doc == _END_SENTINEL:
            return [
                (-negated_doc, score)
                for score, negated_doc in sorted(heap, reverse=True)
            ]
        score = 0
        for i in reversed(range(len(posting_lists))):
            if i < first_essential and score + cumulative_bounds[i] < threshold:
                break
            cursors[i] = position = bisect_left(docs[i], doc, cursors[i])
            if docs[i][position] == doc:
                score += scores[i][position]
                cursors[i] += 1
        if score >= threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc)
            )
            if len(heap) == k:
                threshold = heap[0][0] + 1
