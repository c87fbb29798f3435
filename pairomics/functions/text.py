"""SQL expressions for normalizing gene symbols and parsing numbers and CSV fields."""

from pairomics.functions.expressions import literal
from pairomics.functions.numeric import finite

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
BYTE_ORDER_MARK = chr(0xFEFF)
TAB = literal("\t")

_NON_WHITESPACE = r"(?U)\S"
_PADDING = r"(?U)\s*(;|\A|\z)\s*"
_DECIMAL = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Fast paths for the common cases: visible ASCII without a semicolon, and a short number.
_SINGLE_ASCII_SYMBOL = r"\A[!-:<-~]+\z"
_PLAIN_DECIMAL = r"\A ?-?[0-9]{1,20}+(?:\.[0-9]*+)?\z"

# Possessive quantifiers keep the regex engine from recursing through long quoted fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'\A"({_QUOTED_CONTENT})"'


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    Most text is ASCII and already trimmed. Checking for that is several times faster than trimming.
    """
    is_ascii = f"length({text}) = octet_length({text})"
    is_trimmed = f"{text} >= '!' AND substr({text}, -1) >= '!' AND {is_ascii}"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITESPACE)}))"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"{text} RLIKE {literal(_NON_WHITESPACE)}"


def normalize_symbol(text: str) -> str:
    """Normalize a gene symbol by trimming and upper-casing it."""
    return f"upper({trim_whitespace(text)})"


def split_symbols(text: str) -> str:
    """Split semicolon-delimited text into distinct, non-empty symbols."""
    tokens = f"split(upper(regexp_replace({text}, {literal(_PADDING)}, '$1')), ';')"
    symbols = f"array_distinct(array_remove({tokens}, ''))"
    return f"IF({text} RLIKE {literal(_SINGLE_ASCII_SYMBOL)}, array(upper({text})), {symbols})"


def parse_decimal(text: str) -> str:
    """Parse text as a finite decimal number, returning null if it is invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal notation.
    """
    fallback = finite(f"double(regexp_extract({text}, {literal(_DECIMAL)}, 1))")
    return f"""CASE WHEN {text} RLIKE {literal(_PLAIN_DECIMAL)} THEN double({text})
        WHEN {text} RLIKE {literal(_DECIMAL)} THEN {fallback} END"""


def join_with_semicolons(values: str) -> str:
    """Join array elements into a semicolon-delimited string."""
    return f"array_join(CAST({values} AS ARRAY<STRING>), ';')"


def split_csv_fields(line: str, separator: str = ",") -> str:
    """Split a CSV line or record into a variable-length array of fields.

    Double quotes may enclose a field and are escaped by doubling. ``from_csv`` cannot be used
    when each file has its own columns, since it needs one schema for all rows.
    """
    sep = _escape_regex_char(separator)
    field_pattern = literal(rf'{sep}((?:"{_QUOTED_CONTENT})?[^{sep}]*+)')
    raw_fields = (
        f"regexp_extract_all(concat({literal(separator)}, {line}), {field_pattern}, 1)"
    )
    unquoted = (
        f"""replace(regexp_replace(field, {literal(_QUOTED_FIELD)}, '$1'), '""', '"')"""
    )
    parsed = f"""transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field))"""
    return f"""IF(contains({line}, '"'), {parsed}, split({line}, {literal(sep)}))"""


def has_unclosed_quote(line: str, separator: str = ",") -> str:
    """Check whether the line contains an unterminated quoted field."""
    sep = _escape_regex_char(separator)
    pattern = (
        rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^{sep}]*+{sep})*+"{_QUOTED_CONTENT}\z'
    )
    return f"""(contains({line}, '"') AND {line} RLIKE {literal(pattern)})"""


def has_unescaped_quote(line: str) -> str:
    """Check whether the line has an unescaped quote, which may open or close a field."""
    pattern = rf'\A{_QUOTED_CONTENT}"'
    return f"""(contains({line}, '"') AND {line} RLIKE {literal(pattern)})"""


def has_valid_quoting(line: str, separator: str = ",") -> str:
    """Check whether quotes only enclose whole fields (RFC 4180). The last field may be unclosed."""
    sep = _escape_regex_char(separator)
    field_pattern = rf'(?:"{_QUOTED_CONTENT}"|[^{sep}"]*+)'
    pattern = rf'\A(?:{field_pattern}{sep})*+(?:{field_pattern}|"{_QUOTED_CONTENT})\z'
    return f"({line} RLIKE {literal(pattern)})"


def closes_quoted_field(line: str, separator: str = ",") -> str:
    """Check whether a line that starts inside a quoted field closes it at a field boundary."""
    pattern = rf'\A{_QUOTED_CONTENT}" *(?:{_escape_regex_char(separator)}|\z)'
    return f"({line} RLIKE {literal(pattern)})"


def has_text_after_quote(line: str, separator: str = ",") -> str:
    """Check whether a field has characters other than spaces after its closing quote."""
    sep = _escape_regex_char(separator)
    quoted_field = rf'"{_QUOTED_CONTENT}"[ &&[^{sep}]]*+'
    pattern = rf'\A(?:(?:{quoted_field}|(?!")[^{sep}]*+){sep})*+{quoted_field}[^{sep}]'
    return f"({line} RLIKE {literal(pattern)})"


def strip_bom(text: str) -> str:
    """Strip a leading byte order mark."""
    return (
        f"IF(startswith({text}, {literal(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )


def strip_carriage_return(text: str) -> str:
    """Strip a trailing carriage return."""
    return rf"IF(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def _escape_regex_char(char: str) -> str:
    return char if char.isalnum() else "\\" + char
