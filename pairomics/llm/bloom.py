"""A Bloom filter of bounded size, built with DataFrame functions, for prefiltering scans."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import aggregate_by

# 32 MB. Having more keys than words raises the false positive rate but never causes false negatives.
MAX_WORDS = 2**22

_WORDS_PER_KEY = 2
_PAGE_WORDS = 4096

# Each key sets three bits in one word. Three 6-bit fields select the bits; the rest select the word.
_HASH_BIT_OFFSETS = (0, 6, 12)
_WORD_SHIFT = 18


class BloomFilter:
    """Bloom filter over a ``key`` column of well-mixed 64-bit values. Scans the input twice."""

    def __init__(self, keys: DataFrame) -> None:
        self._words = min(_WORDS_PER_KEY * keys.count() + 1, MAX_WORDS)
        zeros = keys.sparkSession.range(self._words).selectExpr(
            "id AS word", "0L AS bits"
        )
        key_masks = keys.selectExpr(
            f"{self._word('key')} AS word", f"{_bit_mask_expr('key')} AS bits"
        )
        words = aggregate_by(zeros.union(key_masks), ["word"], bits="bit_or(bits)")
        paged_words = words.withColumn("page", F.expr(f"word DIV {_PAGE_WORDS}"))
        pages = aggregate_by(
            paged_words,
            ["page"],
            bits="sort_array(collect_list(struct(word, bits))).bits",
        )
        self._table = pages.selectExpr(
            "flatten(sort_array(collect_list(struct(page, bits))).bits)"
        )

    def might_contain(self, key_expr: str) -> Column:
        """Return a membership predicate for ``key_expr``. Rare false positives are possible."""
        mask = F.expr(_bit_mask_expr(key_expr))
        word = F.get(self._table.scalar(), F.expr(f"int({self._word(key_expr)})"))
        return word.bitwiseAND(mask) == mask

    def to_numpy(self) -> np.ndarray:
        """Collect the filter as a NumPy array for use with :func:`might_contain`."""
        return np.asarray(self._table.toArrow()[0][0].values).view(np.uint64)

    def _word(self, key_expr: str) -> str:
        return f"shiftrightunsigned({key_expr}, {_WORD_SHIFT}) % {self._words}"


def _bit_mask_expr(key_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key_expr}, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test an array of keys inside a task. The NumPy version of :meth:`BloomFilter.might_contain`."""
    keys = keys.view(np.uint64)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (keys >> offset & 63) for offset in _HASH_BIT_OFFSETS]
    )
    return words[(keys >> _WORD_SHIFT) % len(words)] & masks == masks
