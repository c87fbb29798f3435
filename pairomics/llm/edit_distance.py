"""Banded, bit-parallel edit distance with a threshold, as a SQL expression (Hyyrö, 2003)."""

from pairomics.settings import InvalidInput

MAX_THRESHOLD = 30


def banded_distance(first: str, second: str, threshold: int) -> str:
    """Return SQL for the Levenshtein distance of two string columns, capped at ``threshold + 1``.

    Edits are counted in characters. The common prefix and suffix are stripped first, since they
    cannot change the distance.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise InvalidInput(f"the edit threshold must lie between 0 and {MAX_THRESHOLD}")
    min_length = f"least(length({first}), length({second}))"
    trimmed_chars = {
        name: split_characters(
            f"substring({text}, _head + 1, length({text}) - _head - _tail)"
        )
        for name, text in (("_rows", first), ("_columns", second))
    }
    distance = _let(
        _sweep_band(threshold),
        _head=common_affix_length("left", first, second, min_length),
        _tail=common_affix_length("right", first, second, f"{min_length} - _head"),
        **trimmed_chars,
    )
    length_filter = f"abs(length({first}) - length({second})) <= {threshold}"
    return f"if({length_filter}, {distance}, {threshold + 1})"


def _let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings, each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def split_characters(text: str) -> str:
    return f"array_remove(split({text}, ''), '')"


def common_affix_length(side: str, first: str, second: str, max_length: str) -> str:
    """Return SQL that binary searches for the common prefix or suffix length, up to ``max_length``."""
    affixes_match = (
        f"_more <= _most AND {side}({first}, _more) = {side}({second}, _more)"
    )
    step = _let(
        f"if({affixes_match}, _more, _known)", _more="_known + shiftleft(1, _bit)"
    )
    bits = "sequence(length(bin(_most)) - 1, 0)"
    return _let(f"aggregate({bits}, 0, (_known, _bit) -> {step})", _most=max_length)


def _sweep_band(threshold: int) -> str:
    """Return SQL that evaluates a diagonal band of ``2 * threshold + 1`` rows, column by column.

    The bit vectors ``up`` and ``down`` hold the positive and negative vertical deltas of the distance
    matrix. ``edits`` tracks the diagonal that ends in the last cell, along which it never decreases.
    """
    width = 2 * threshold + 1
    band_mask = 2**width - 1
    above_first_row_mask = 2**threshold - 1
    length_diff = "(size(_rows) - size(_columns))"
    match_mask = " | ".join(
        f"if(get(_rows, _state.done + {bit - threshold}) <=> _char, {2**bit}L, 0L)"
        for bit in range(width)
    )
    step = _let(
        _state_struct(
            done="_state.done + 1",
            up=f"((_level & _state.up) | ~(shiftright(_level, 1) | _rises)) & {band_mask}L",
            down="shiftright(_level, 1) & _rises",
            edits=f"_state.edits + 1 - getbit(_level, {threshold} + {length_diff})",
        ),
        _same=match_mask,
        _level=f"((((_same & _state.up) + _state.up) ^ _state.up) | _same | _state.down) & {band_mask}L",
        _rises="_state.down | ~(_level | _state.up)",
    )
    initial_state = _state_struct(
        "0",
        f"{band_mask - above_first_row_mask}L",
        f"{above_first_row_mask}L",
        f"abs({length_diff})",
    )
    update_state = f"(_state, _char) -> if(_state.edits > {threshold}, _state, {step})"
    return f"aggregate(_columns, {initial_state}, {update_state}).edits"


def _state_struct(done: str, up: str, down: str, edits: str) -> str:
    return f"named_struct('done', {done}, 'up', {up}, 'down', {down}, 'edits', {edits})"
