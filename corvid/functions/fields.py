"""Field access on semi-structured values and parsing of point messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SP = r"[ \t\n\r\f\u000B]"
# A decimal number: optional sign, digits, optional fraction.
NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"
# A point message "x y" after trimming ASCII white space.
POINT_PATTERN = rf"^{_SP}*({NUMBER}){_SP}+({NUMBER}){_SP}*\z"


def json_string_field(text: Column, path: str) -> Column:
    """The string at ``path`` (e.g. ``$.cuisine``) of a JSON text.

    Parsed as an open VARIANT value: NULL for NULL, invalid JSON, a missing
    field or a field that is not a JSON string (numbers and lists do not turn
    into text).  JSON escapes are decoded.
    """
    # The parser stops after the first value.  A second list member with the text's own
    # hash is only found right behind it if the text is one complete value.
    mark = F.xxhash64(text).cast("string")
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), mark, F.lit('"]')))
    alone = F.try_variant_get(parsed, "$[1]", "string") == mark
    inner = "$[0]" + path.removeprefix("$")
    field = F.try_variant_get(parsed, inner, "variant")
    return F.when(alone & (F.schema_of_variant(field) == "STRING"), F.try_variant_get(parsed, inner, "string"))


def point_xy(message: Column) -> tuple[Column, Column]:
    """``(x, y)`` doubles of a UTF-8 ``"x y"`` message; NULL when invalid."""
    text = message.cast("string")
    x = F.regexp_extract(text, POINT_PATTERN, 1)
    y = F.regexp_extract(text, POINT_PATTERN, 2)
    valid = x != ""
    return F.when(valid, x.cast("double")), F.when(valid, y.cast("double"))
