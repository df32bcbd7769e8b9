"""Extract values from downloaded scripts. The text is parsed as data and never executed."""

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def string_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def text_before(text: str, delimiter: str) -> str:
    """Return the substring before the first `delimiter`, or null if it is not found."""
    return f"nullif(substring_index({text}, {string_literal(delimiter)}, 1), {text})"


def text_after(text: str, delimiter: str) -> str:
    """Return the substring after the first `delimiter`, or null if it is not found.

    Slicing by byte offset avoids scanning the whole string to count characters.
    """
    start = (
        f"octet_length({text_before(text, delimiter)}) + {len(delimiter.encode()) + 1}"
    )
    return f"string(substr(binary({text}), {start}))"


def text_between(text: str, opening: str, closing: str) -> str:
    """Extract text between the first `opening` and next `closing`; null if either is missing."""
    return text_before(text_after(text, opening), closing)


def parse_json_number(text: str) -> str:
    """Parse `text` as a double, or return null if it is not a valid JSON number."""
    return f"CASE WHEN {text} RLIKE {string_literal(_JSON_NUMBER)} THEN CAST({text} AS DOUBLE) END"


def parse_json_array(text: str, element_type: str) -> str:
    """Parse `text` as exactly one JSON array of `element_type`, or return null.

    `from_json` alone ignores trailing text and accepts a single object as an array. Parsing
    `[text,null]` and checking that the null sentinel is the second element rules out both.
    """
    schema = string_literal(f"array<array<{element_type}>>")
    wrapped = f"from_json(concat('[', {text}, ',null]'), {schema}, {_STRICT_JSON})"
    return f"""transform(array({wrapped}),
        parsed -> CASE WHEN size(parsed) = 2 AND get(parsed, 1) IS NULL THEN parsed[0] END)[0]"""
