"""Strict JSON reading with built-in functions, in which every value is read as text.

As text, a string is its content, a number or boolean is as written, an array or object is compact
JSON in source order, and null is null. Plain `from_json` departs from that in ways that corrupt
data quietly: it accepts garbage after the value, respells `12.50` as `12.5` and `17937310.5` as
`1.79373105E7`, and escapes emoji inside nested values. `read_json` closes those gaps.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?\d[-+.\deE]*+)'
# A short fraction between 0.001 and ten million, without a final zero, is written back as it was.
_STABLE_FRACTION = r"[^\d]\d{1,7}\.(?!000)\d{0,5}[1-9]"
_UNQUOTED_FRACTION = (
    rf"\d(?:[.eE][-+\deE]++|(?<=-0))(?=\s*+[,\]}}])(?<!{_STABLE_FRACTION})"
)
# A member name that no input can know.
_SENTINEL = f"seal_{secrets.token_hex(12)}"
# Unicode noncharacters: reserved for private bookkeeping, so they are never part of real text.
_ESCAPE_MARKER = "\ufdd1"
_MARKER = "\ufdd0"


def has_fractions(text: Column) -> Column:
    """Whether a JSON text may hold an unquoted fraction, or `-0`, that would be respelled."""
    return text.rlike(_UNQUOTED_FRACTION)


def parse_json(
    text: Column, shape: str, as_written: bool = True, fractions: Column | None = None
) -> Column:
    """Parse `text` into `shape`, a struct, map or array type with string leaves.

    The result is null unless the text is exactly one JSON value of that kind. A struct member of
    the wrong kind is null on its own.

    Looking for fractions costs as much as parsing. Pass `as_written=False` where spelling does not
    matter, or pass as `fractions` what `has_fractions` said of a text that contains this one.
    """
    # The parser stops at the end of the first value. The envelope makes it read the whole text. A
    # text that closes the list itself must add a member, or guess a name, to reach the end.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"values":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
    )
    well_formed = F.from_json(
        envelope, "other string, flawed string", _STRICT_JSON_OPTIONS
    )["flawed"].isNull()

    def unpack(parsed: Column) -> Column:
        values = parsed[_SENTINEL]["values"]
        sealed = F.map_keys(parsed[_SENTINEL]) == F.lit(["values", _SENTINEL])
        valid = (
            sealed & (F.size(values) == 1) & (parsed["flawed"].isNull() | well_formed)
        )
        if not as_written:
            return F.when(valid, values[0])
        suspect = has_fractions(text) if fractions is None else fractions
        return F.when(valid, _preserve_number_format(values[0], text, shape, suspect))

    frame = f"{_SENTINEL} map<string,array<{shape}>>, flawed string"
    return let(F.from_json(envelope, frame, _STRICT_JSON_OPTIONS), unpack)


def _preserve_number_format(
    value: Column, text: Column, shape: str, fractions: Column
) -> Column:
    """Return `value`, or parse `text` again with care in the rare case that it was respelled."""
    respelled = let(
        value.cast("string"),
        lambda shown: shown.contains(r"\uD") | (shown.rlike(r"\.|\b0\b") & fractions),
    )
    # Numbers pass through the parser as marked strings. Literal backslashes are marked too, which
    # tells them from those of the surrogate escapes that the parser adds.
    marked = _replace(text, "\\\\", "\\\\" + _MARKER)
    marked = F.regexp_replace(marked, _STRING_OR_NUMBER, f'$1"{_MARKER}$2"')
    marked = _replace(marked, f'"{_MARKER}"', "")
    leaves = F.to_json(F.from_json(marked, shape))
    leaves = F.regexp_replace(leaves, rf'\\"{_MARKER}([^\\]++)\\"', "$1")
    leaves = _replace(_replace(leaves, r"\\uD", r"\uD"), _MARKER, "")
    return F.when(respelled, F.from_json(leaves, shape)).otherwise(value)


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _build_struct_schema(names: Iterable[str]) -> str:
    return (
        "struct<" + ",".join(f"`{name}`:string" for name in dict.fromkeys(names)) + ">"
    )


def parse_json_fields(
    text: Column, names: Iterable[str], fractions: Column | None = None
) -> Column:
    """The named members of a JSON object as a struct; null if `text` is not an object."""
    return parse_json(text, _build_struct_schema(names), fractions=fractions)


def parse_json_map(text: Column, as_written: bool = True) -> Column:
    """All members of a JSON object as a map, each name once; null if `text` is not an object."""

    def without_repeats(found: Column) -> Column:
        names = F.array_distinct(F.map_keys(found))
        return F.when(F.size(names) == F.size(found), found).otherwise(
            F.map_from_arrays(names, F.transform(names, lambda name: found[name]))
        )

    return let(parse_json(text, "map<string,string>", as_written), without_repeats)


def parse_json_array(text: Column) -> Column:
    """The elements of a JSON array; null if `text` is not an array."""
    return parse_json(text, "array<string>")


def escape_strings(text: Column) -> Column:
    """Mark the strings of a JSON text that, read as text, could be mistaken for objects.

    Do this before reading a text level by level, and `unshield` the objects of the last level.
    """
    return F.when(
        text.contains('"{'), _replace(text, '"{', '"' + _ESCAPE_MARKER + "{")
    ).otherwise(text)


def unescape_object(value: Column) -> Column:
    """The original JSON of a value read from a shielded text, if it is an object."""
    return F.when(value.startswith("{"), _replace(value, _ESCAPE_MARKER, ""))


def parse_object_array(text: Column, shape: str) -> Column:
    """Each element of a JSON array as the struct `shape`; an element that is no object is null."""
    # One stray element spoils the typed parse of a list. Only then is it read element by element.
    return F.coalesce(
        parse_json(text, f"array<{shape}>"),
        F.transform(
            parse_json_array(escape_strings(text)),
            lambda it: parse_json(unescape_object(it), shape),
        ),
    )


def tag_strings(text: Column) -> Column:
    """Start every string of a JSON text, names included, with a space.

    Read as text, the string `"12"` and the number `12` look alike; once tagged they do not. A
    space after every quote does it, because the one after a closing quote is mere white space.
    """
    plain_quotes = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\u0022", r'$1\\"')
    return _replace(
        F.when(text.contains(r"\u0022"), plain_quotes).otherwise(text), '"', '" '
    )


def tag_name(name: Column) -> Column:
    """How a member name reads in a tagged text."""
    return F.concat(F.lit(" "), _replace(name, '"', '" '))


def untag_string(tagged: Column) -> Column:
    """The original content of a name or string read from a tagged text."""
    return F.substr(_replace(tagged, '" ', '"'), F.lit(2))


def untag_json(tagged: Column) -> Column:
    """The JSON of any value read from a tagged text."""
    in_array = F.to_json(F.array(untag_string(tagged)))
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(" "), F.btrim(in_array, F.lit("[]")))
        .otherwise(_replace(tagged, '" ', '"'))
    )


def json_type_of(tagged: Column) -> Column:
    """The JSON kind of a value read from a tagged text."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(" "), "string")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )
