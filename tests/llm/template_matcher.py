"""Reference template matcher using regexes and nested loops, plus synthetic question generators."""

import re
from collections import defaultdict

from pairomics.llm.templates import WORD_LISTS
from tests.llm.corpora import generate_text

SLOT_VALUES = {
    "name": [
        "Tom",
        "Ann",
        "Mary Jane",
        "Li Wei",
        "Dr. Ode",
        "Jo van Dam",
        "Anne-Marie",
        "J. Roe",
    ],
    "number": [
        "5",
        "12",
        "3.5",
        "1,200",
        "seven",
        "twenty five",
        "two hundred and six",
    ],
    "unit": ["km", "miles", "square feet", "meters per second", "dollars"],
}
PLACEHOLDERS = [
    "<name0>",
    "<name0>",
    "<name1>",
    "<number0>",
    "<number1>",
    "<number2> <unit0>",
]


def generate_question_template(rng):
    parts = (
        f"{generate_text(rng.random(), rng.randint(1, 4))} {rng.choice(PLACEHOLDERS)}"
        for _ in range(9)
    )
    return " ".join(list(parts)[: rng.randint(1, 9)]) + "?"


def fill_template(rng, template, consistent=True):
    sampled_values = {
        kind: rng.sample(values, 3) for kind, values in SLOT_VALUES.items()
    }

    def get_slot_value(match):
        return sampled_values[match[1]][
            int(match[2]) if consistent else rng.randrange(2)
        ]

    return re.sub(r"<([a-z]+)(\d)>", get_slot_value, template)


def build_word_list_pattern(*list_names):
    return (
        rf"(?i:{'|'.join(' '.join(WORD_LISTS[name] for name in list_names).split())})\b"
    )


NUMBER_PATTERN = rf"(?:\d(?:[.,]\d|\w)*|{build_word_list_pattern('number', 'scale')})"
UNIT_PATTERN = build_word_list_pattern("unit")
NAME_PATTERN = rf"(?!{build_word_list_pattern('number', 'scale', 'unit', 'pronoun', 'opener', 'and', 'per')})[A-Z]\w*"
TOKEN_PATTERN = re.compile(
    rf"(?P<number>(?:{build_word_list_pattern('scale')} and (?={NUMBER_PATTERN})|{NUMBER_PATTERN}[ -](?={NUMBER_PATTERN}))*{NUMBER_PATTERN})"
    rf"|(?P<unit>{UNIT_PATTERN}(?:(?: per)? {UNIT_PATTERN})*)"
    rf"|(?P<name>{NAME_PATTERN}(?:(?: {build_word_list_pattern('particle')} |(?:(?<=Dr)|(?<=\b[A-Z]))\. |[ -]){NAME_PATTERN})*)"
    rf"|(?P<pronoun>{build_word_list_pattern('pronoun')})|\w+"
)
WORD_PATTERN = re.compile(r"(?:\w|(?<=\d)[.,](?=\d))+")


def tokenize(text, as_template):
    """Return (symbol, slot type or None, value, word positions) for each token."""
    tokens, position = [], 0
    for match in (TOKEN_PATTERN if as_template else WORD_PATTERN).finditer(text):
        kind = match.lastgroup
        value = tuple(WORD_PATTERN.findall(match[0].lower()))
        slot = kind if kind != "pronoun" else None
        tokens.append(
            (
                kind or value,
                slot,
                value,
                range(position, position := position + len(value)),
            )
        )
    return tokens


def windows(tokens, length):
    for start in range(len(tokens) - length + 1 if length else 0):
        window = tokens[start : start + length]
        if not all(slot for _, slot, _, _ in window):
            yield start, tuple(symbol for symbol, *_ in window)
        elif any(slot == "name" for _, slot, _, _ in window):
            yield start, tuple(
                value if slot == "name" else slot for _, slot, value, _ in window
            )


def passages(items, as_template):
    """Yield (item ID, tokens, run) for each run of consecutive windows that always co-occur."""
    tokenized_items = [
        (item_id, tokenize(text, as_template)) for item_id, text in items
    ]
    windows_per_item = [
        list(windows(tokens, min(len(tokens), 10))) for _, tokens in tokenized_items
    ]
    predecessors = defaultdict(set)
    successors = defaultdict(set)
    for item_windows in windows_per_item:
        keys = [key for _, key in item_windows]
        for prev_key, next_key in zip([None, *keys], [*keys, None]):
            predecessors[next_key].add(prev_key)
            successors[prev_key].add(next_key)
    for (item_id, item_tokens), item_windows in zip(tokenized_items, windows_per_item):
        runs = []
        for start, key in item_windows:
            if (
                not runs
                or len(predecessors[key]) > 1
                or len(successors[runs[-1][-1][1]]) > 1
            ):
                runs.append([])
            runs[-1].append((start, key))
        yield from ((item_id, item_tokens, run) for run in runs)


def is_consistent(token_pairs):
    slots = [
        (source[1], source[2], target[2]) for source, target in token_pairs if source[1]
    ]
    name_slots = {slot for slot in slots if slot[0] == "name"}
    conflicts = len(set(slots)) - len({source for _, source, _ in slots})
    conflicts += len(name_slots) - len({target for _, _, target in name_slots})
    return 10 * conflicts <= len(slots)


def leaks(texts, items):
    """Yield (index, matched item IDs, matched word count, all-verbatim flag) for each text."""
    passages_by_mode = {
        as_template: list(passages(items, as_template)) for as_template in (False, True)
    }
    for doc_id, text in enumerate(texts):
        matched_ids = set()
        covered = {False: set(), True: set()}
        for as_template, runs in passages_by_mode.items():
            tokens, positions_by_key = tokenize(text, as_template), defaultdict(list)
            for pos, key in (
                window for length in range(11) for window in windows(tokens, length)
            ):
                positions_by_key[key].append(pos)
            for item_id, item_tokens, run in runs:
                alignments = defaultdict(set)
                for start, key in run:
                    for pos in positions_by_key[key]:
                        alignments[pos - start].update(range(start, start + len(key)))
                for offset, item_positions in alignments.items():
                    if is_consistent(
                        [
                            (item_tokens[pos], tokens[pos + offset])
                            for pos in item_positions
                        ]
                    ):
                        matched_ids.add(item_id)
                        covered[as_template].update(
                            *(tokens[pos + offset][3] for pos in item_positions)
                        )
        matched_words = covered[False] | covered[True]
        yield doc_id, sorted(matched_ids), len(matched_words), bool(
            matched_words
        ) and matched_words == covered[False]
