"""Parsing and validation of raw JSON Lines records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schema import EVENT_COLUMNS, JSON_FIELDS

ACCEPTED = "ok"

# Invalid fields become null and malformed lines become all-null events. Naive timestamps are UTC.
READ_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}

# Spark's default timestamp format would truncate to milliseconds.
WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# The declared schema, with timestamp and price left in raw form for validation.
_RAW_FIELDS = {**JSON_FIELDS, "timestamp": "string", "price": "variant"}
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Holds lines that fail to parse. The dotted name is unlikely to collide with an event field.
_CORRUPT_RECORD_COLUMN = "tillstream.unreadable"

_TIME_ZONE_PATTERN = r"T[\d:.]*+[Z+-]"
_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?\z"

# Maps variant type name prefixes to JSON types. All other variant types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "VOI": "null",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}


def parse_top_level_fields(line: Column | str) -> Column:
    """Parse a line into a map of field name to variant; null unless it is a single JSON object."""
    return F.try_parse_json(line).try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type without coercion, so a quoted number is a string."""
    prefix = F.substring(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), 1, 3)
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(type_map, prefix), F.lit("number"))


def parse_raw_fields(line: Column | str) -> Column:
    """Parse a line once into the struct used by both :func:`verdict` and :func:`to_typed_event`."""
    fields = {**_RAW_FIELDS, _CORRUPT_RECORD_COLUMN: "string"}
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    return F.from_json(
        line,
        schema,
        {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def to_typed_event(raw: Column) -> Column:
    """Build a struct of the six event columns. Timestamps not in strict ISO-8601 become null."""
    raw_ts = raw["timestamp"]
    zoned_ts = F.when(raw_ts.rlike(_TIME_ZONE_PATTERN), raw_ts).otherwise(
        F.concat(raw_ts, F.lit("Z"))
    )
    converted = {
        "event_time": F.when(
            raw_ts.rlike(_ISO_DATE_TIME), zoned_ts.try_cast("timestamp")
        ),
        "price": raw["price"].try_cast("double"),
    }
    return F.struct(
        *(converted.get(name, raw[name]).alias(name) for name in EVENT_COLUMNS)
    )


def verdict(line: Column, raw: Column, event: Column) -> Column:
    """Validate a line and return the first rejection reason, or ``ACCEPTED``."""
    is_invalid_price = ~json_type(raw["price"]).isin("null", "number") | (
        event["price"] < 0
    )
    return (
        F.when(F.btrim(line, F.lit(" \t")) == "", "blank")
        .when(raw.isNull() | raw[_CORRUPT_RECORD_COLUMN].isNotNull(), "malformed")
        .when(event["event_time"].isNull(), "bad_time")
        .when(F.coalesce(event["user_id"], F.lit("")) == "", "no_user")
        .when(F.coalesce(event["event_type"], F.lit("")) == "", "no_type")
        .when(is_invalid_price, "bad_price")
        .otherwise(ACCEPTED)
    )
