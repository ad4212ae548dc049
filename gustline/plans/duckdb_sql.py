"""Building blocks of the DuckDB statements that state what queries return.

The statements read the tables as views under their own names
(``weather_messages``, ``reading_log`` ...) and restate each query's result
independently of Spark, for tests.  This module holds the parts they share:
the typed parse of a wire line and the last-write-wins resolutions.
"""

from __future__ import annotations

from gustline.functions.wire import STANDARD_LAYOUT, WireLayout

_INT_RE = r"[+-]?[0-9]+"
_DOUBLE_RE = (r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)"
              r"([eE][+-]?[0-9]+)?)[\x00-\x20]*")
_TRIM_RE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _int(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '{_INT_RE}') THEN TRY_CAST({f} AS INTEGER) END"


def _double(f: str) -> str:
    return (f"CASE WHEN regexp_full_match({f}, '{_DOUBLE_RE}') "
            f"THEN TRY_CAST(regexp_replace({f}, '{_TRIM_RE}', '', 'g') AS DOUBLE) END")


def annotated_sql(source: str, text: str, layout: WireLayout = STANDARD_LAYOUT,
                  default_six_hour: bool = False) -> str:
    """A SELECT over ``source`` adding the reading columns, reason and field."""
    def f(pos: int) -> str:
        return f"_p[{pos + 1}]"

    cols = {name: f(pos) for name, pos in layout.text.items()}
    cols.update({name: _int(f(pos)) for name, pos in layout.ints.items()})
    for name, pos in layout.doubles.items():
        if default_six_hour and name == "six_hour_precip":
            cols[name] = (f"CASE WHEN {f(pos)} IS NULL OR regexp_full_match({f(pos)}, ' *') "
                          f"THEN 0.0 ELSE {_double(f(pos))} END")
        else:
            cols[name] = _double(f(pos))
    d1, d2, d3 = layout.date_fields
    cols["date"] = f"{f(d1)} || '-' || {f(d2)} || '-' || {f(d3)}"
    order = ["wsid", "date", "year", "month", "day", "hour", "temperature", "dewpoint",
             "pressure", "wind_direction", "wind_speed", "sky_condition", "sky_condition_text",
             "one_hour_precip", "six_hour_precip"]
    min_fields = layout.min_fields - 1 if default_six_hour else layout.min_fields
    checks = sorted((pos, name) for name, pos in {**layout.ints, **layout.doubles}.items())
    first_bad = "CASE " + " ".join(f"WHEN {n} IS NULL THEN {p}" for p, n in checks) + " END"
    typed = ", ".join(f"{cols[c]} AS {c}" for c in order)
    return f"""
SELECT *,
  CASE WHEN {text} IS NULL THEN 'null_value'
       WHEN _nf < {min_fields} THEN 'too_few_fields'
       WHEN ({first_bad}) IS NOT NULL THEN 'bad_number' END AS reason,
  CASE WHEN {text} IS NOT NULL AND _nf >= {min_fields} THEN {first_bad} END AS field
FROM (
  SELECT * EXCLUDE (_p), {typed}
  FROM (SELECT *, string_split({text}, ',') AS _p, len(string_split({text}, ',')) AS _nf FROM {source})
)"""


READING_COLS = ("wsid, date, year, month, day, hour, temperature, dewpoint, pressure, "
                "wind_direction, wind_speed, sky_condition, sky_condition_text, "
                "one_hour_precip, six_hour_precip")

# Message columns, quoted because some are DuckDB keywords.
MESSAGE_ID_COLS = 'topic, "partition", "offset"'

# Valid readings of weather_messages under the standard layout, with the
# message's id, key and timestamp.
PARSED_MESSAGES = f"""parsed AS (
  SELECT {MESSAGE_ID_COLS}, key, {READING_COLS}, "timestamp"
  FROM ({annotated_sql('weather_messages', 'value')}) WHERE reason IS NULL
)"""

# The latest valid message per station-hour key.
UPSERTED_READINGS = """upserted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wsid, date, year, month, day, hour
                                 ORDER BY "timestamp" DESC, topic DESC, "partition" DESC,
                                          "offset" DESC) AS _rn
    FROM parsed) WHERE _rn = 1
)"""

