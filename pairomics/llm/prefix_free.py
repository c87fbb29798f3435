"""Prefix-free parsing and suffix sorting (Boucher et al., 2019) within a single task.

A window of bytes is a trigger if its minimum rolling hash is at either end (a closed syncmer;
Edgar, 2021). Unlike a hash-modulo test, this rule guarantees a trigger in every substring of
``length`` bytes. A phrase runs from just after the start of one trigger to the end of the next, so
each position starts exactly one phrase suffix that ends in its first trigger. No such suffix is a
prefix of another. Positions can therefore be sorted by phrase suffix, with ties broken by the
parse suffix that follows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pairomics.llm.arrays import HASH_MULTIPLIER, change_mask, concat_ranges


class PrefixFreeParse(NamedTuple):
    """The phrases of a buffer of concatenated texts, in order.

    Each phrase belongs to text ``owner``, begins at ``start``, and ends with the window at
    ``trigger``. Its first ``count`` positions start a full-length substring that fits in the text.
    """

    owner: np.ndarray
    start: np.ndarray
    trigger: np.ndarray
    count: np.ndarray


def trigger_width(length: int) -> int:
    """Return the largest window width that guarantees a trigger in any ``length``-byte substring."""
    return (length + _hash_width(length) + 1) // 2


def _hash_width(length: int) -> int:
    return min(8, length // 2)


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> PrefixFreeParse:
    """Split the texts delimited by ``offsets`` into phrases."""
    trigger = _find_triggers(data, length)
    text_index = np.searchsorted(offsets, trigger, side="right") - 1
    start = np.maximum(np.append(0, trigger + 1)[:-1], offsets[text_index])
    count = np.minimum(trigger, offsets[text_index + 1] - length) - start + 1
    return PrefixFreeParse(
        *(field[count > 0] for field in (text_index, start, trigger, count))
    )


def _find_triggers(data: np.ndarray, length: int) -> np.ndarray:
    if len(data) < length:
        return np.empty(0, np.int64)
    hash_width = _hash_width(length)
    windows = np.ndarray(
        len(data) - hash_width + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    hashes = (
        (windows & np.uint64(256**hash_width - 1)) * HASH_MULTIPLIER >> 32
    ).astype(np.uint32)
    last_offset = trigger_width(length) - hash_width
    minima, covered = hashes, 0
    while covered < last_offset:
        step = min(covered + 1, last_offset - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return np.flatnonzero(
        (minima == hashes[:-last_offset]) | (minima == hashes[last_offset:])
    )


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all substrings of ``length`` bytes.

    Returns their start positions in sorted order, and a mask marking the first of each run of
    equal substrings.
    """
    phrases = parse_phrases(data, offsets, length)
    positions = concat_ranges(phrases.start, phrases.count)
    phrase_ids = np.repeat(np.arange(len(phrases.start)), phrases.count)
    dict_ranks = _rank_dictionary_suffixes(data, phrases, length)
    parse_ranks, lcp = _rank_parse_suffixes(data, offsets, phrases, length)

    order = np.argsort(dict_ranks * len(parse_ranks) + parse_ranks[phrase_ids])
    positions = positions[order]
    phrase_ids = phrase_ids[order]
    is_run_start = change_mask(dict_ranks[order])
    tied = np.flatnonzero(~is_run_start)
    prev_ranks = parse_ranks[phrase_ids[tied - 1]]
    curr_ranks = parse_ranks[phrase_ids[tied]]
    trigger_distance = phrases.trigger[phrase_ids[tied]] - positions[tied]
    is_run_start[tied] = (
        trigger_distance + _range_minima(lcp, prev_ranks, curr_ranks) < length
    )
    return positions, is_run_start


def _rank_dictionary_suffixes(
    data: np.ndarray, phrases: PrefixFreeParse, length: int
) -> np.ndarray:
    """Sort the suffixes of the distinct phrases and return each position's phrase suffix rank."""
    ends = phrases.trigger + trigger_width(length)
    dict_ids = _dense_rank_rows(_to_padded_rows(data, phrases.start, ends, length))
    first_indices = np.unique(dict_ids, return_index=True)[1]
    sizes = (phrases.trigger - phrases.start + 1)[first_indices]
    starts = concat_ranges(phrases.start[first_indices], sizes)
    suffix_ranks = _dense_rank_rows(
        _to_padded_rows(data, starts, np.repeat(ends[first_indices], sizes), length)
    )
    return suffix_ranks[
        concat_ranges((np.cumsum(sizes) - sizes)[dict_ids], phrases.count)
    ]


def _rank_parse_suffixes(
    data: np.ndarray, offsets: np.ndarray, phrases: PrefixFreeParse, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the parse suffixes that follow the phrases, comparing only the first ``length`` bytes.

    Returns each suffix's rank, and the longest common prefix (LCP) in bytes of adjacent suffixes
    in sorted order.
    """
    suffix_bytes = _to_padded_rows(
        data, phrases.trigger, offsets[phrases.owner + 1], length
    )
    order = np.argsort(_dense_rank_rows(suffix_bytes))
    matches = suffix_bytes[order[1:]] == suffix_bytes[order[:-1]]
    return np.argsort(order), np.where(
        matches.all(axis=1), length, matches.argmin(axis=1)
    )


def _to_padded_rows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return slices of ``data`` as rows, truncated or zero-padded to ``width``."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[np.minimum(ends - starts, width)]
    return rows


def _dense_rank_rows(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row of bytes."""
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return np.asarray(pc.rank(strings, tiebreaker="dense")).astype(np.int64) - 1


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using two overlapping power-of-two spans."""
    minima = np.zeros(len(starts), values.dtype)
    active, span = np.arange(len(starts)), 1
    while len(active):
        minima[active] = np.minimum(values[starts[active]], values[ends[active] - span])
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
        active = active[ends[active] - starts[active] >= span]
    return minima
