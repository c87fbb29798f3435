"""Token counting for byte-level byte-pair encoding (BPE), without materializing the tokens.

A word's bytes are stored in a linked list, with adjacent pairs in a min-heap keyed by rank. The
lowest-ranked pair is merged until none remain; the token count is then the number of bytes minus
the number of merges. Each distinct word in a block is counted once, and every worker keeps a
bounded cache of counts.

Very long words, such as genomes, are merged in overlapping windows to keep the heap small. Two
tokenizations can be joined at a shared token (Berglund and van der Merwe, 2023), and this condition
is checked at every window boundary.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from pairomics.llm.arrays import (
    iter_block_slices,
    byte_buffer,
    from_byte_buffer,
    map_texts,
    iter_chunks,
    sum_by_offsets,
)
from pairomics.session import ensure_parallelism
from pairomics.settings import InvalidInput

# Together these limit each worker's cache to about 150 MB.
_MAX_CACHED_WORDS = 1_300_000
_MAX_CACHED_WORD_BYTES = 40

# Pads both ends of a word and marks positions freed by a merge. It is never merged.
_SENTINEL_SYMBOL = 256

# Matches up to the next boundary recognized by `_find_safe_boundaries`.
_UP_TO_SAFE_BOUNDARY = re.compile(
    rb"(?s).*?(?=[ \n][^\x00-\x20\xc2\xe1-\xe3]|(?<=[A-Za-z])[^A-Za-z\x80-\xff])"
)

# Pre-tokenization and merging use over 100 bytes per character, so process this many at a time.
_WINDOW = 2**13

# Maximum characters of lookahead needed to decide whether a word starts at a given position.
_LOOKAHEAD = 4


class Vocabulary(NamedTuple):
    """BPE merge rules: ``ranks[left][right]`` is a pair's rank and ``merged[rank]`` its new symbol.

    The first 256 symbols are the raw bytes. Each entry in ``specials`` always counts as one token.
    """

    ranks: list[dict[int, int]]
    merged: list[int]
    specials: list[str]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    Raises ``InvalidInput`` for options that would change the counts, such as a normalizer.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    # Printable bytes map to themselves; the rest map to consecutive code points from U+0100.
    alphabet = sorted(ByteLevel.alphabet())
    remapped_chars = (char for char in alphabet if ord(char) > 255)
    symbols = {
        chr(byte) if chr(byte) in alphabet else next(remapped_chars): byte
        for byte in range(256)
    }
    symbols[""] = _SENTINEL_SYMBOL
    for token in config["model"]["vocab"]:
        symbols.setdefault(token, len(symbols))

    ranks, merged = [{} for _ in symbols], []
    for rank, pair in enumerate(config["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[symbols[left]][symbols[right]] = rank
        merged.append(symbols[left + right])
    return Vocabulary(
        ranks, merged, [token["content"] for token in config["added_tokens"]]
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or config["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        raise InvalidInput(
            "only plain byte-level byte-pair vocabularies can be counted"
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    No BOS or EOS token is added. Null and empty texts have zero tokens, rows are counted
    independently, and empty input returns no rows. An unbroken sequence, such as a genome or CJK
    text without spaces, needs a few bytes of memory per input byte; otherwise memory usage is
    independent of text length.
    """
    # Workers reuse their copy of a broadcast variable, so the count cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), {}))

    def count_batch(texts: pa.Array) -> pa.Array:
        vocabulary_fields, cache = broadcast_state.value
        return pa.array(token_counts(texts, Vocabulary(*vocabulary_fields), cache))

    return ensure_parallelism(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        map_texts(count_batch, "bigint").alias("n_tokens"),
    )


def token_counts(
    texts: pa.Array, vocabulary: Vocabulary, cache: dict[bytes, int]
) -> np.ndarray:
    """Return the number of tokens in each text. ``cache`` memoizes counts across calls."""
    if not vocabulary.specials:
        return _count_ordinary_tokens(texts, vocabulary, cache)
    sorted_specials = sorted(
        (token.encode() for token in vocabulary.specials), key=len, reverse=True
    )
    pattern = "|".join(
        "".join(rf"\x{byte:02x}" for byte in token) for token in sorted_specials
    )
    parts = pc.split_pattern_regex(texts, pattern)
    counts = _count_ordinary_tokens(parts.values, vocabulary, cache)
    return sum_by_offsets(counts + 1, np.asarray(parts.offsets)) - 1


def _count_ordinary_tokens(
    texts: pa.Array, vocabulary: Vocabulary, cache: dict
) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for block in iter_block_slices(texts):
        for batch in iter_chunks(texts[block], _UP_TO_SAFE_BOUNDARY):
            counts[block] += _count_batch_tokens(batch, vocabulary, cache)
    return counts


def _count_batch_tokens(
    texts: pa.Array, vocabulary: Vocabulary, cache: dict
) -> np.ndarray:
    if len(cache) > _MAX_CACHED_WORDS:
        cache.clear()
    data, offsets = byte_buffer(texts)
    boundaries = _find_safe_boundaries(data, offsets)
    encoded = from_byte_buffer(data, boundaries).dictionary_encode()
    unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
    counts = [
        cache.get(chunk) or _count_chunk_tokens(chunk, vocabulary, cache)
        for chunk in unique_chunks
    ]
    tokens_per_chunk = np.array(counts, np.int64).take(np.asarray(encoded.indices))
    return sum_by_offsets(tokens_per_chunk, np.searchsorted(boundaries, offsets))


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the word boundaries that can be detected from two adjacent bytes.

    A word ends where an ASCII letter is followed by an ASCII non-letter. A word starts at the last
    space or newline before a visible character in the same text.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_visible[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & is_visible[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _count_chunk_tokens(chunk: bytes, vocabulary: Vocabulary, cache: dict) -> int:
    if chunk.removeprefix(b" ").isalpha():
        words = [chunk]
    else:
        text = chunk.decode(errors="replace")
        words = (
            text[start:end].encode()
            for start, end in pairwise(_iter_word_boundaries(text))
        )
    count = sum(
        cache.get(word) or _count_word_tokens(word, vocabulary, _WINDOW)
        for word in words
    )
    if len(chunk) <= _MAX_CACHED_WORD_BYTES:
        cache[chunk] = count
    return count


def _iter_word_boundaries(text: str) -> Iterator[int]:
    """Yield the start offset of each word, followed by the end offset of the last word."""
    pre_tokenize, offset = ByteLevel(add_prefix_space=False).pre_tokenize_str, 0
    yield 0
    while offset + _WINDOW < len(text):
        spans = pre_tokenize(text[offset : offset + _WINDOW])
        confirmed_ends = [
            offset + end for _, (_, end) in spans if end <= _WINDOW - _LOOKAHEAD
        ]
        yield from confirmed_ends
        # A long word is a run of one character class, so resuming mid-word finds the same end.
        offset = max([*confirmed_ends[-1:], offset + _WINDOW - 2 * _LOOKAHEAD])
    yield from (offset + end for _, (_, end) in pre_tokenize(text[offset:]))


def _count_word_tokens(word: bytes, vocabulary: Vocabulary, window_size: int) -> int:
    """Count a word's tokens as its byte length minus the number of merges.

    Each window starts at a token near the end of the previous window. If it does not reproduce that
    token, the whole word is retried with double the window size.
    """
    start = count = 0
    n_merges, next_pos = _apply_bpe_merges(word[:window_size], vocabulary)
    while start + window_size < len(word):
        overlap_start = 0
        while next_pos[overlap_start] < window_size - window_size // 8:
            overlap_start = next_pos[overlap_start]
            count = count + 1
        start = start + overlap_start
        shared_token_len = next_pos[overlap_start] - overlap_start
        n_merges, next_pos = _apply_bpe_merges(
            word[start : start + window_size], vocabulary
        )
        if overlap_start == 0 or next_pos[0] != shared_token_len:
            return _count_word_tokens(word, vocabulary, 2 * window_size)
    return count + len(word) - start - n_merges


def _apply_bpe_merges(word: bytes, vocabulary: Vocabulary) -> tuple[int, list[int]]:
    """Merge the lowest-ranked adjacent pair, leftmost first on ties, until none remain.

    Returns the number of merges and a list mapping each token's start to the next token's start.
    """
    ranks, merged, _ = vocabulary
    symbols = [*word, _SENTINEL_SYMBOL]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 1))
    heap = [
        (rank, pos)
        for pos, byte in enumerate(word)
        if (rank := ranks[byte].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        successor = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[successor]) != rank:
            continue  # Stale heap entry: one of its symbols was merged after it was pushed.
        n_merges += 1
        symbols[pos] = symbol = merged[rank]
        symbols[successor] = _SENTINEL_SYMBOL
        left, right = prev_pos[pos], next_pos[successor]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(symbol)) is not None:
            heappush(heap, (rank, left))
        if (rank := ranks[symbol].get(symbols[right])) is not None:
            heappush(heap, (rank, pos))
    return n_merges, next_pos
