"""Task-local verbatim and template tokenization of a block of texts, with window hashing.

Verbatim tokenization emits one token per word, ignoring case and punctuation. Template tokenization
replaces each number, unit or name with a *slot*: a single placeholder token for its type,
regardless of how many words it spans.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairomics.llm.arrays import (
    RollingHash,
    change_mask,
    concat_ranges,
    mix64,
    make_struct_array,
)
from pairomics.llm.words import Words, iter_word_chunks

# English words grouped by their role in a template.
WORD_LISTS = {
    "number": """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety dozen""",
    "scale": "hundred thousand million billion",
    "unit": """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch
        inches foot feet ft yard yards mile miles mg kg gram grams kilogram kilograms ounce ounces
        oz pound pounds lb lbs ton tons ml liter liters litre litres gallon gallons cup cups second
        seconds minute minutes hour hours day days week weeks month months year years mph kph cent
        cents dollar dollars euro euros yen percent degree degrees square cubic""",
    # Pronouns vary with names, so they are all normalized to the same token.
    "pronoun": "he she they him her them his hers their theirs",
    # Common sentence starters, which are capitalized but are not names.
    "opener": """a after all an as at before but each every find for from how i if in it last on
        so the then there these this to we what when where which while who why with you""",
    # A period after a title does not end the name.
    "title": "mr mrs ms dr prof st",
    # Connectors, which are part of a slot when they occur inside a name, large number or unit.
    "particle": "al bin da de del der di van von",
    "and": "and",
    "per": "per",
}

WINDOW_COLUMNS = """template boolean, key bigint, length int, position bigint, first_word bigint,
    last_word bigint, slots array<struct<at: bigint, name: boolean, value: bigint>>"""

_ROLE = {name: role_id for role_id, name in enumerate([*WORD_LISTS, "unlisted"])}
_WORDING, _NUMBER, _UNIT, _NAME, _PRONOUN = range(5)
_PLACEHOLDERS = mix64(np.arange(_PRONOUN + 1))

# Trailing tokens to defer: a slot and a possible continuation are ambiguous until the next word.
_UNSETTLED = 2


class _WordFeatures(NamedTuple):
    owner: np.ndarray
    place: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opens_line: np.ndarray
    hashes: np.ndarray
    role: np.ndarray
    kind: np.ndarray


class Tokenization:
    """Tokens for a chunk of texts, starting ``token_offset`` tokens into the first text."""

    def __init__(
        self, words: _WordFeatures, template: bool, token_offset: int, final: bool
    ) -> None:
        self._words = words
        self._template = template
        self._skipped = token_offset
        self._final = final
        kinds = np.zeros_like(words.kind)
        self._values = words.hashes
        self._bounds = np.arange(len(kinds) + 1)
        self.owner = words.owner
        tokens = self._values
        if template:
            token_starts, kinds = _group_words_into_slots(words)
            self._bounds = np.append(token_starts, len(words.kind))
            self.owner = words.owner[token_starts]
            self._values = RollingHash(words.hashes)(
                token_starts, self._bounds[1:]
            ).view(np.uint64)
            self._values[words.role[token_starts] == _ROLE["pronoun"]] = _PLACEHOLDERS[
                _PRONOUN
            ]
            tokens = np.where(
                kinds == _WORDING, self._values, _PLACEHOLDERS.take(kinds)
            )
        self._kinds = kinds
        self._tokens = tokens
        self._hash = RollingHash(tokens)
        self._slots_before = np.append(0, np.cumsum(kinds != _WORDING))
        self._settled = len(kinds) if final else max(len(kinds) - _UNSETTLED, 0)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash key of every window contained in a single text.

        A window of only placeholders would match any list of values, so its names are hashed by
        value. Windows of only numbers and units are skipped and left to verbatim tokenization.
        """
        text_idx = self.owner[: self._settled]
        starts = np.flatnonzero(
            text_idx[: max(len(text_idx) - length + 1, 0)] == text_idx[length - 1 :]
        )
        keys = self._hash(starts, starts + length)
        is_all_slots = (
            self._slots_before[starts + length] - self._slots_before[starts] == length
        )
        if not is_all_slots.any():
            return starts, keys
        is_name = self._kinds == _NAME
        keys[is_all_slots] = RollingHash(np.where(is_name, self._values, self._tokens))(
            starts[is_all_slots], starts[is_all_slots] + length
        )
        names_before = np.append(0, np.cumsum(is_name))
        is_informative = ~is_all_slots | (
            names_before[starts + length] > names_before[starts]
        )
        return starts[is_informative], keys[is_informative]

    def are_whole_texts(self, starts: np.ndarray, length: int) -> np.ndarray:
        text_idx = self.owner[starts]
        n_tokens = np.bincount(self.owner)[text_idx] + self._skipped * (text_idx == 0)
        return (n_tokens == length) & self._final

    def describe(self, starts: np.ndarray, keys: np.ndarray, length: int) -> dict:
        """Build the ``WINDOW_COLUMNS``. Window and slot positions are token offsets in the text."""
        text_idx = self.owner[starts]
        shift = np.where(
            text_idx == 0, self._skipped, -np.searchsorted(self.owner, text_idx)
        )
        slot_counts = self._slots_before[starts + length] - self._slots_before[starts]
        slot_idx = np.flatnonzero(self._kinds)[
            concat_ranges(self._slots_before[starts], slot_counts)
        ]
        slots = make_struct_array(
            at=slot_idx + shift.repeat(slot_counts),
            name=self._kinds[slot_idx] == _NAME,
            value=self._values[slot_idx].view(np.int64),
        )
        return {
            "template": np.full(len(starts), self._template),
            "key": keys,
            "length": np.full(len(starts), length, np.int32),
            "position": starts + shift,
            "first_word": self._words.place[self._bounds[starts]],
            "last_word": self._words.place[self._bounds[starts + length] - 1],
            "slots": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(slot_counts)), slots
            ),
        }

    def remainder(self, window: int) -> tuple[_WordFeatures, int]:
        """Return the trailing words that may start a later window, and their token offset."""
        n_consumed = max(self._settled - window + 1, 0)
        return (
            _WordFeatures(
                *(field[self._bounds[n_consumed] :] for field in self._words)
            ),
            self._skipped + n_consumed,
        )


def iter_tokenizations(block: pa.Array, window: int) -> Iterator[Tokenization]:
    """Yield the verbatim and template tokenizations of each chunk.

    Chunks overlap so that every window of up to ``window`` tokens is fully contained in one.
    """
    lexicon = Words(WORD_LISTS.values())
    chunks = (
        _extract_word_features(words, lexicon) for words in iter_word_chunks(block)
    )
    carryover = {}
    for words, next_words in pairwise(chain(chunks, [None])):
        for template in (False, True):
            prefix, token_offset = carryover.get(template, (None, 0))
            combined = (
                _WordFeatures(*map(np.concatenate, zip(prefix, words)))
                if prefix
                else words
            )
            tokenization = Tokenization(
                combined, template, token_offset, final=next_words is None
            )
            carryover[template] = tokenization.remainder(window)
            yield tokenization


def _extract_word_features(words: Words, lexicon: Words) -> _WordFeatures:
    lexicon_idx = pc.index_in(words.hashes, pa.array(lexicon.hashes)).fill_null(-1)
    role = (
        np.append(lexicon.owner, _ROLE["unlisted"]).astype(np.uint8).take(lexicon_idx)
    )

    def has_role(*role_names: str) -> np.ndarray:
        return np.array([name in role_names for name in _ROLE]).take(role)

    kind = np.zeros(len(role), np.uint8)
    kind[words.capitalized & has_role("unlisted", "title", "particle")] = _NAME
    kind[words.numeric | has_role("number", "scale")] = _NUMBER
    kind[has_role("unit")] = _UNIT
    positions = words.positions(np.arange(len(role)))
    hashes = words.hashes.view(np.uint64)
    return _WordFeatures(
        words.owner,
        positions,
        words.starts,
        words.ends,
        words.opens_line,
        hashes,
        role,
        kind,
    )


def _group_words_into_slots(words: _WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's first word index and kind. Punctuation and newlines end a slot."""
    kind, role = words.kind.copy(), words.role
    is_abbreviation = (kind == _NAME) & (
        (role == _ROLE["title"]) | (words.ends - words.starts == 1)
    )
    is_adjacent = ~words.opens_line & ~change_mask(words.owner)
    is_adjacent[1:] &= words.starts[1:] - words.ends[:-1] <= 1 + is_abbreviation[:-1]

    inner_idx = (
        np.flatnonzero(
            is_adjacent[1:-1]
            & is_adjacent[2:]
            & (kind[:-2] == kind[2:])
            & (kind[2:] > 0)
        )
        + 1
    )
    is_connector = (role[inner_idx] == _ROLE["particle"]) & (
        kind[inner_idx - 1] == _NAME
    )
    is_connector |= (role[inner_idx] == _ROLE["and"]) & (
        role[inner_idx - 1] == _ROLE["scale"]
    )
    is_connector |= (role[inner_idx] == _ROLE["per"]) & (kind[inner_idx - 1] == _UNIT)
    kind[inner_idx[is_connector]] = kind[inner_idx[is_connector] - 1]
    token_starts = np.flatnonzero(~is_adjacent | change_mask(kind) | (kind == _WORDING))
    return token_starts, kind[token_starts]
