"""Column expressions that classify, split and read JSON text.

Spark's JSON readers stop after the first complete value and ignore what follows, so they cannot tell
`{"a":1}` from `{"a":1} junk`. Here the text is read as the first element of an array whose second
element is a mark made from the text itself. Text `x` is exactly one JSON value when `[x,mark]` has two
elements and the second is the mark: whatever else stands in `x` would end the array early, add
elements or be invalid. So one parse both checks the text and gives its value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from roadlens.functions.planning import bind

# Options that make Spark's JSON parser reject what JSON does not allow.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Characters JSON allows around a value.
_JSON_SPACE = " \t\r\n"
# Characters with Unicode's White_Space property: what is trimmed from lines.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# The field that holds the mark when objects are read.
_MARK = "\x01mark"


def strip_json_space(text: Column) -> Column:
    return F.btrim(text, F.lit(_JSON_SPACE))


def strip_line(line: Column) -> Column:
    """A line without white space around it, and without the commas at its end."""
    return F.rtrim(F.btrim(line, F.lit(WHITE_SPACE)), F.lit(","))


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_single_json_value(text: Column) -> Column:
    """True when `text` is one complete JSON value with nothing after it; null text gives false."""
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), _mark(text), F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(bind(marked, lambda m: (F.size(m) == 2) & (F.get(m, 1) == _mark(text))), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when `text` is one complete JSON object (`{}` included)."""
    return F.coalesce(strip_json_space(text).startswith("{"), F.lit(False)) & is_single_json_value(text)


def read_json_object(text: Column, schema: StructType) -> Column:
    """The fields of the object that `text` is, as a struct; null when it isn't one complete JSON object."""
    marked_schema = ArrayType(StructType([*schema.fields]).add(_MARK, StringType()))
    ending = F.concat(F.lit(',{"\\u0001mark":"'), _mark(text), F.lit('"}]'))
    marked = F.from_json(F.concat(F.lit("["), text, ending), marked_schema, STRICT_JSON)
    return bind(marked, lambda m: F.when((F.size(m) == 2) & (F.get(m, 1)[_MARK] == _mark(text)), F.get(m, 0)))


def _piece(text: Column, is_object: Column) -> Column:
    return F.struct(text.alias("text"), is_object.alias("is_object"))


def _array_pieces(text: Column) -> Column:
    """Elements of a valid JSON array.

    Spark gives an element's text, and a string's text can look like an object. So the elements' types are read from
    a copy of the array in which every string is empty.
    """
    without_escapes = F.regexp_replace(text, r"\\.", "")
    shapes = F.from_json(F.regexp_replace(without_escapes, '"[^"]*+"', '""'), "array<string>")
    return F.zip_with(
        F.from_json(text, "array<string>"),
        shapes,
        lambda element, shape: _piece(F.coalesce(element, F.lit("null")), F.coalesce(shape.startswith("{"), F.lit(False))),
    )


def _line_pieces(text: Column) -> Column:
    """LF or CRLF lines, trimmed and without trailing commas, but for empty ones and lone brackets."""
    lines = F.filter(F.transform(F.split(text, "\n"), strip_line), lambda line: ~line.isin("", "[", "]"))
    return F.transform(lines, lambda line: _piece(line, line.startswith("{") & is_single_json_value(line)))


def json_pieces(text: Column) -> Column:
    """The pieces of a stored text, each with its own text and whether it is a JSON object: array<struct<text, is_object>>.

    If the whole text is one JSON document, the pieces are its array's elements, or the document itself. Otherwise they are
    its lines, so an array left open still yields its records.
    """
    trimmed = strip_json_space(text)
    whole = F.when(trimmed.startswith("["), _array_pieces(text)).otherwise(F.array(_piece(trimmed, trimmed.startswith("{"))))
    return F.when(is_single_json_value(text), whole).otherwise(_line_pieces(text))


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, r"^\x{FEFF}", "")


def utf8_text(content: Column) -> Column:
    """Bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))
