"""Decoding of message values into typed records.

A record type is a ``StructType`` passed as a value: the top-level fields that
producers send and the types they land as.  A value is kept when its UTF-8
text, after leading white space, starts with a complete JSON object; whatever
follows the object is ignored.  Fields are matched by exact, case-sensitive
name, missing fields are null, extra fields are ignored, and a field of the
wrong type is null while the rest of the record is kept:

* strings take a JSON string's text, or a JSON number's literal text;
* strict strings (see :func:`text_only`) take JSON strings only, and named
  values (see :func:`named`) only those that are one of the names;
* timestamps take an integer of epoch milliseconds within the years 0001-9999;
* integers take a JSON integer that fits the type; doubles any JSON number;
* booleans take ``true`` or ``false``.

Everything runs as built-in expressions, so decoding stays on the JVM.  Most
texts are parsed once: one from which ``from_json`` takes every field without
complaint is an object.  Only the others are tested with ``json_object_keys``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType, TimestampType)

from streamland.functions.columns import col_, day_key, epoch_ms_to_timestamp, utf8_text


def text_only(field: str) -> StructField:
    """A text field that takes JSON strings but no numbers."""
    return StructField(field, StringType(), metadata={"numbers": False})


def named(field: str, *names: str) -> StructField:
    """A text field that only takes one of the names."""
    return StructField(field, StringType(), metadata={"numbers": False, "names": list(names)})


# The readings and controls that the landing apps take in.
RECORD = StructType([
    StructField("string", StringType()),
    StructField("time", TimestampType()),
    StructField("int", IntegerType()),
    StructField("bool", BooleanType()),
])
RECORD_FIELDS = RECORD.names

# What devices report about themselves.
DEVICE_STATUS = StructType([
    StructField("device", StringType()),
    StructField("time", TimestampType()),
    named("state", "ONLINE", "SLEEPING", "OFFLINE", "FAULT"),
    StructField("battery", IntegerType()),
    StructField("volts", DoubleType()),
    StructField("charging", BooleanType()),
])

# JSON parsing options: strict quoting, no NaN/Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "mode": "PERMISSIVE"}

# A text that is one JSON string, number, true, false or null (arrays are found separately).
JSON_SCALAR = (r'^[ \t\n\r]*('
                      r'"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
                      r'|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'
                      r'|true|false|null)[ \t\n\r]*$')

# White space a JSON text may carry around its value.
JSON_BLANK = r'^[ \t\n\r]*$'

# What the quick functions (json_object_keys, json_array_length) take in a JSON text although it is not allowed
# there: single quotes, and control characters inside strings.
NEEDS_STRICT_PARSE = r"['\x00-\x1f]"

# Skips strings and punctuation up to the next number, true or false outside of strings.
NEXT_LITERAL = (r'(\G(?:[^"0-9a-z-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|null)*+)'
                r'(-?[0-9][0-9.eE+-]*+|true|false)')
LITERAL_MARK = "\x01"

# Where the parser notes a text that it could not take in whole.
NOT_TAKEN = "\x01not taken"
ESCAPED_MARK = rf"\u{ord(LITERAL_MARK):04x}"


def of_fields(record: StructType, *names: str) -> StructType:
    """The record type with only some of its fields, for jobs that need no others."""
    return StructType([record[name] for name in names])


def event_day(record: StructType) -> Column:
    """The UTC day 'yyyyMMdd' of the record's first timestamp field; null if it has none."""
    times = [f.name for f in record.fields if isinstance(f.dataType, TimestampType)]
    return day_key(F.col(f"`{times[0]}`")) if times else F.lit(None).cast("string")


def _valid(text: Column, quick: Column, as_type: str) -> Column:
    """Whether ``quick`` took the text, and a strict parse too where the two could differ."""
    strict = ~text.rlike(NEEDS_STRICT_PARSE) | F.from_json(text, as_type, JSON_OPTIONS).isNotNull()
    return F.coalesce(quick.isNotNull() & strict, F.lit(False))


def is_json_object(text: str | Column) -> Column:
    """True when the text starts (after white space) with a complete JSON object."""
    t = col_(text)
    return _valid(t, F.json_object_keys(t), "map<string,string>")


def reject_reason(text: str | Column, wire: str | Column | None = None) -> Column:
    """Why a value cannot become a record, or null when it can.

    'empty' for null, empty or blank values; 'not_object' for a complete JSON
    value that is not an object; 'malformed' for anything else.  ``wire`` is
    the parser's reading of the text, if there is one already.
    """
    t = col_(text)
    kept = is_json_object(t) if wire is None else is_record(t, wire)
    return (F.when(kept, F.lit(None).cast("string"))
            .when(t.isNull() | t.rlike(JSON_BLANK), F.lit("empty"))
            .when(_valid(t, F.json_array_length(t), "array<string>") | t.rlike(JSON_SCALAR), F.lit("not_object"))
            .otherwise(F.lit("malformed")))


def _wire_type(landed: DataType) -> DataType:
    return LongType() if isinstance(landed, TimestampType) else landed


def parse_wire(text: str | Column, record: StructType = RECORD) -> Column:
    """The parser's first reading of a JSON object text: a struct with timestamps as epoch milliseconds."""
    wire = StructType([StructField(f.name, _wire_type(f.dataType)) for f in record.fields]
                      + [StructField(NOT_TAKEN, StringType())])
    return F.from_json(col_(text), wire, JSON_OPTIONS | {"columnNameOfCorruptRecord": NOT_TAKEN})


def is_record(text: str | Column, wire: str | Column) -> Column:
    """:func:`is_json_object` of a text that :func:`parse_wire` has read already."""
    taken = col_(wire).isNotNull() & col_(wire)[NOT_TAKEN].isNull()
    return taken | is_json_object(text)


def mark_literals(text: Column) -> Column:
    """A JSON text with each number, true and false turned into a string that begins with a mark."""
    return F.regexp_replace(text, F.lit(NEXT_LITERAL), F.lit(rf'$1"\{ESCAPED_MARK}$2"'))


def _exact_text(text: Column, parsed: Column, field: StructField) -> Column:
    """A text field as declared, from what the parser made of it.

    The parser turns every JSON value into text and rewrites numbers on the
    way.  Only values that look like one of these are looked at again.
    """
    names, numbers = field.metadata.get("names"), field.metadata.get("numbers", True)
    as_type = lambda kind: F.from_json(text, StructType([StructField(field.name, kind)]), JSON_OPTIONS)[field.name]
    as_map, as_array = as_type(MapType(StringType(), StringType())), as_type(ArrayType(StringType()))
    # With all literals turned into marked strings, the parser leaves their text alone.
    marked = F.from_json(mark_literals(text), StructType([StructField(field.name, StringType())]),
                         JSON_OPTIONS)[field.name]
    is_literal = marked.startswith(LITERAL_MARK) & ~parsed.startswith(LITERAL_MARK)
    literal = F.substring(marked, 2, 2**31 - 1)
    number = F.when(~literal.isin("true", "false"), literal)
    other_value = r'^(?:[{\["0-9-]|true$|false$)' if not numbers else r'^(?:[{\["]|true$|false$|-?[0-9]+[.eE]|0$)'
    exact = (F.when(~parsed.rlike(other_value), parsed)
             .when(parsed.startswith("{"), F.when(as_map.isNull(), parsed))
             .when(parsed.startswith("["), F.when(as_array.isNull(), parsed))
             .when(is_literal, number if numbers else F.lit(None))
             .otherwise(parsed))
    return F.when(parsed.isin(names), exact) if names else exact


def typed_fields(wire: str | Column, text: str | Column, record: StructType = RECORD) -> list[Column]:
    """The record's columns from the parser's reading of ``text``."""
    w, fields = col_(wire), []
    for field in record.fields:
        value = w[field.name]
        if isinstance(field.dataType, TimestampType):
            value = epoch_ms_to_timestamp(value)
        elif isinstance(field.dataType, StringType):
            value = _exact_text(col_(text), value, field)
        fields.append(value.alias(field.name))
    return fields


def may_hold(value: str | Column, field: str) -> Column:
    """False only for values that cannot have a field of that name, written as it is or with escapes."""
    text = utf8_text(value)
    return text.contains(field) | text.contains("\\")


def decode_values(messages: DataFrame, record: StructType, keep: list[str]) -> DataFrame:
    """``messages`` whose ``value`` is a JSON object: the ``keep`` columns, then the record's fields."""
    parsed = (messages.select(*keep, utf8_text("value").alias("_text"))
              .select(*keep, "_text", parse_wire("_text", record).alias("_parsed")))
    # Exploded instead of filtered: Spark would move a filter ahead of the parser, and so parse every text twice.
    kept = F.explode(F.when(is_record("_text", "_parsed"), F.array("_parsed")))
    return (parsed.select(*keep, "_text", kept.alias("_wire"))
            .select(*keep, *typed_fields("_wire", "_text", record)))


def holds_records(text: str | Column) -> Column:
    """True when the text starts (after white space) with a complete JSON array of one or more objects only."""
    t = col_(text)
    objects = F.from_json(t, "array<map<string,string>>", JSON_OPTIONS)
    return F.coalesce(t.rlike(r"^[ \t\n\r]*\[") & _valid(t, F.json_array_length(t), "array<string>")
                      & (F.size(objects) > 0) & F.forall(objects, lambda item: item.isNotNull()), F.lit(False))


def record_texts(text: str | Column) -> Column:
    """The JSON texts of an array's objects, with numbers as they were written.

    The parser rewrites numbers on the way, so they travel as marked strings.
    Marks that the text has itself are doubled meanwhile.
    """
    doubled = F.replace(col_(text), F.lit(ESCAPED_MARK), F.lit(ESCAPED_MARK * 2))
    unmarked = rf'"\{ESCAPED_MARK}(-?[0-9][0-9.eE+-]*|true|false)"'
    return F.transform(F.from_json(mark_literals(doubled), "array<string>", JSON_OPTIONS), lambda item: F.replace(
        F.regexp_replace(item, unmarked, "$1"), F.lit(ESCAPED_MARK * 2), F.lit(ESCAPED_MARK)))


def field_kinds(text: str | Column) -> Column:
    """``field, kind`` of a JSON object's top-level fields, where the last value of a repeated name counts.

    ``kind`` is 'boolean', 'integer' (a number without fraction or exponent
    that fits 64 bits), 'number', 'other', or null for a JSON null.
    """
    t = col_(text)
    fields = F.map_entries(F.from_json(mark_literals(t), "map<string,string>", JSON_OPTIONS))
    # Strings that begin with the mark themselves are told from literals by the unmarked text.
    own = F.when(t.contains(ESCAPED_MARK), F.map_values(F.from_json(t, "map<string,string>", JSON_OPTIONS)))

    def kind(entry: Column, at: Column) -> Column:
        value, literal = entry["value"], F.substring(entry["value"], 2, 2**31 - 1)
        marked = value.startswith(LITERAL_MARK) & ~F.coalesce(F.get(own, at).startswith(LITERAL_MARK), F.lit(False))
        return (F.when(value.isNull(), F.lit(None).cast("string")).when(~marked, "other")
                .when(literal.isin("true", "false"), "boolean")
                .when(literal.rlike("^-?[0-9]+$") & literal.try_cast("bigint").isNotNull(), "integer").otherwise("number"))

    kinds = F.transform(fields, lambda entry, at: F.struct(entry["key"].alias("field"), kind(entry, at).alias("kind")))
    names = F.transform(fields, lambda entry: entry["key"])
    last = F.filter(kinds, lambda entry, at: F.array_position(F.reverse(names), entry["field"]) == F.size(names) - at)
    return F.when(F.size(F.array_distinct(names)) == F.size(names), kinds).otherwise(last)
