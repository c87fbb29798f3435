"""Vectorized word tokenization for blocks of texts."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pairomics.llm.arrays import RollingHash, decode_utf8, mix64, iter_chunks

# Kana and ideographs are written without spaces, so each character is treated as a separate word.
_CJK_RANGE = slice(0x3040, 0xA000)

# Safe word boundaries: non-alphanumeric ASCII, except a period or comma that may be part of a number;
# Unicode spaces and general punctuation; and East Asian punctuation, kana and ideographs.
_WORD_SEPARATOR = rb"""[^\w.,\x80-\xff] | _ | [.,][^0-9\x80-\xff] | \xc2\xa0 | \xe2\x80
    | \xe3\x80[\x80-\x83] | \xe3[\x81-\xbf] | [\xe4-\xe9]"""
_UP_TO_SEPARATOR = re.compile(
    rb"(?sx) .{0,1048576}? (?=%b) | .{1048576} [\x80-\xbf]{0,3}" % _WORD_SEPARATOR
)

_OTHER, _LETTER, _CAPITAL, _DIGIT, _ALONE = range(5)


def find_whitespace_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace in a buffer of texts."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    return np.flatnonzero(in_word[1:] & is_boundary), np.flatnonzero(
        in_word[:-1] & is_boundary
    )


class Words:
    """Texts tokenized into alphanumeric runs in any script. A period or comma between digits joins them.

    Word ``n`` spans the code points from ``starts[n]`` to ``ends[n]`` of text ``owner[n]``, and
    ``offsets`` delimit the words of each text. Hashes are case-insensitive. If the first text continues
    a longer one, its positions are offset by the number of skipped code points and words.
    """

    def __init__(
        self, texts: Iterable[str], skipped_code_points: int = 0, skipped_words: int = 0
    ) -> None:
        texts = [f"{text}\n" for text in texts]
        code_points = np.frombuffer("".join(["\n", *texts]).encode("utf-32-le"), "<u4")
        class_table, lowercase_table = _build_code_point_tables(
            int(code_points.max()) + 1
        )
        char_classes = class_table.take(code_points)

        between_digits = (
            np.flatnonzero((char_classes[:-2] == _DIGIT) & (char_classes[2:] == _DIGIT))
            + 1
        )
        char_classes[
            between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
        ] = _DIGIT
        in_word = char_classes != _OTHER
        is_joinable = in_word & (char_classes != _ALONE)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self._starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
        self._ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1
        self._hash = RollingHash(mix64(lowercase_table).take(code_points))
        self._initials = char_classes[self._starts]
        self.opens_line = code_points[self._starts - 1] == ord("\n")

        text_offsets = np.cumsum([1, *map(len, texts)])
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self._first_words = np.append(-skipped_words, self.offsets[1:])
        text_offsets[0] -= skipped_code_points
        self.starts = self._starts - text_offsets[self.owner]
        self.ends = self._ends - text_offsets[self.owner]
        self.hashes = self._hash(self._starts, self._ends)

    @property
    def capitalized(self) -> np.ndarray:
        return self._initials == _CAPITAL

    @property
    def numeric(self) -> np.ndarray:
        return self._initials == _DIGIT

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_indices - self._first_words[self.owner[word_indices]]

    def stem_hashes(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` code points of each given word, returning 0 for shorter words.

        A stem's hash differs from that of a whole word with the same spelling.
        """
        starts = self._starts[word_indices]
        ends = self._ends[word_indices]
        stems = ~self._hash(starts, np.minimum(starts + length, ends))
        return np.where(ends - starts >= length, stems, 0)


def iter_word_chunks(block: pa.Array, overlap: int = 0) -> Iterator[Words]:
    """Tokenize each chunk from :func:`iter_chunks`, prepending the previous ``overlap`` words.

    Memory stays bounded even for text without whitespace. As a result, a single word longer than a
    megabyte may be split into several.
    """
    carryover = ""
    skipped_code_points = 0
    skipped_words = 0
    for chunk in iter_chunks(block, _UP_TO_SEPARATOR):
        texts = decode_utf8(chunk)
        if carryover:
            texts[0] = carryover + texts[0]
        words = Words(texts, skipped_code_points, skipped_words)
        yield words
        first_text = "".join(texts[:1])
        consumed_words = max(len(words.owner) - overlap, 0)
        consumed_code_points = min(
            words.starts[consumed_words:] - skipped_code_points, default=len(first_text)
        )
        carryover = first_text[consumed_code_points:]
        skipped_code_points += consumed_code_points
        skipped_words += consumed_words


def _build_code_point_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for all code points below ``size``."""
    lowercase_table = np.arange(size, dtype=np.uint32)
    chars = lowercase_table.view("U1")
    class_table = np.strings.isalnum(chars).astype(np.uint8)
    class_table[_CJK_RANGE] *= _ALONE
    class_table[np.strings.isdecimal(chars)] = _DIGIT
    uppercase = np.flatnonzero(np.strings.isupper(chars))
    class_table[uppercase] = _CAPITAL
    lowercase_table[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
    ]
    return class_table, lowercase_table
