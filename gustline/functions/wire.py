"""Column expressions that turn a wire line into a typed reading.

A wire line is comma-separated with no quoting.  Integers are an optional
sign and ASCII digits that fit in 32 bits; doubles follow the JVM's rules
(decimal or exponent form, ``NaN``, ``Infinity``, surrounding blanks).  A
field that does not convert makes the whole line invalid.

Everything here is a built-in expression, so it runs inside whole-stage
code generation; the line is split once and each field read by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field syntax.  Patterns are anchored with ^ and \z (the absolute end: $
# would also match before a final line break).
# An optional sign and ASCII digits.
INT_SYNTAX = r"[+-]?[0-9]+"
# An int of at most nine significant digits, which always fits in 32 bits.
SHORT_INT_SYNTAX = r"[+-]?0*[0-9]{1,9}"
# Blanks (code points up to U+0020) around an optional sign and a decimal or
# exponent number, NaN or Infinity.  Each text matches in one way only, so a
# bad line fails at once.
DOUBLE_SYNTAX = (r"[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
                 r"(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*")
TEXT_SYNTAX = r"[^,]*"

INT_PATTERN = rf"^{INT_SYNTAX}\z"
DOUBLE_PATTERN = rf"^{DOUBLE_SYNTAX}\z"
# An empty field or one made only of spaces.
BLANK_PATTERN = r"^ *\z"


def strict_int(text: Column) -> Column:
    """The field as a 32-bit int, or null if it is not a plain integer."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """The field as a double under the JVM's parsing rules, else null."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


@dataclass(frozen=True)
class WireLayout:
    """Where each reading column sits in a wire line.

    ``text`` columns are copied verbatim, ``ints`` and ``doubles`` converted.
    ``min_fields`` is the field count below which a line is rejected.
    """

    min_fields: int
    text: dict[str, int]
    ints: dict[str, int]
    doubles: dict[str, int]
    date_fields: tuple[int, int, int] = (1, 2, 3)

    def converted_positions(self) -> list[int]:
        """Field positions that must convert, lowest first."""
        return sorted(set(self.ints.values()) | set(self.doubles.values()))

    def line_pattern(self, int_syntax: str = INT_SYNTAX, default_six_hour: bool = False) -> str:
        """One regular expression for a whole valid line: every converted
        field has its syntax and at least ``min_fields`` fields are present.

        With ``default_six_hour`` the six-hour precipitation (the last
        required field) may also be blank or missing."""
        syntax = [TEXT_SYNTAX] * self.min_fields
        for pos in self.ints.values():
            syntax[pos] = int_syntax
        for pos in self.doubles.values():
            syntax[pos] = DOUBLE_SYNTAX
        rest = r"(?:,[\s\S]*)?"
        if default_six_hour:
            last = self.doubles["six_hour_precip"]
            if last != self.min_fields - 1:
                raise ValueError("the six-hour field must be the last required field")
            body = ",".join(syntax[:-1]) + rf"(?:,(?: *|{DOUBLE_SYNTAX}){rest})?"
        else:
            body = ",".join(syntax) + rest
        return rf"^{body}\z"


# The 13-field layout the parser uses: field 11 feeds both the sky text and
# the one-hour precipitation.
STANDARD_LAYOUT = WireLayout(
    min_fields=13,
    text={"wsid": 0, "sky_condition_text": 11},
    ints={"year": 1, "month": 2, "day": 3, "hour": 4,
          "wind_direction": 8, "sky_condition": 10},
    doubles={"temperature": 5, "dewpoint": 6, "pressure": 7, "wind_speed": 9,
             "one_hour_precip": 11, "six_hour_precip": 12},
)

# The 14-field layout of the configuration: field 11 is sky text only and the
# precipitation fields move to 12 and 13.
WIDE_LAYOUT = WireLayout(
    min_fields=14,
    text={"wsid": 0, "sky_condition_text": 11},
    ints={"year": 1, "month": 2, "day": 3, "hour": 4,
          "wind_direction": 8, "sky_condition": 10},
    doubles={"temperature": 5, "dewpoint": 6, "pressure": 7, "wind_speed": 9,
             "one_hour_precip": 12, "six_hour_precip": 13},
)


def split_fields(text: Column, limit: int = -1) -> Column:
    """Split at every comma, keeping empty trailing fields."""
    return F.split(text, ",", limit)


def field_at(parts: Column, position: int) -> Column:
    """The field at a 0-based position, or null past the end."""
    return F.get(parts, position)
