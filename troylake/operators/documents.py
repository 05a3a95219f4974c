"""Encode and parse quote documents: JSON objects with `price`, `currency` and `updatedAt` fields.

A document is malformed unless it is valid UTF-8 and exactly one standard JSON object. Missing or wrongly typed
fields do not make it malformed. For duplicate keys, the last value is used. Spark's parser also rejects numbers
of over 1,000 digits, nesting over 1,000 levels deep and keys of over 50,000 characters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from troylake.functions.text import parse_price, trim_ascii
from troylake.operators.relational import evaluate_once
from troylake.schemas import STRING, columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"

# The strings `from_json` returns for a JSON number that overflows a double.
_OVERFLOW_LITERALS = ('"Infinity"', '"-Infinity"')


def encode_quotes(quotes_df: DataFrame) -> DataFrame:
    """Serialize each row to a UTF-8 JSON `payload` with one field per column, including nulls."""
    renamed_df = quotes_df.withColumnRenamed("updated_at", "updatedAt")
    return renamed_df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("payload")
    )


def _decode_utf8(document_col: str) -> Column:
    text = col(document_col).cast("string")
    return when(is_valid_utf8(text), text)


def _build_string_schema(*field_names: str) -> StructType:
    return columns(**dict.fromkeys([*field_names, "_seal"], STRING))


def _parse_object(df: DataFrame, text: Column, object_schema: DataType) -> DataFrame:
    """Parse `text` with `object_schema` into `_fields`, which is null unless `text` is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect it, the text is parsed as the
    middle element of an array, between two sentinel objects containing its hash. Anything other than one complete
    value either makes the array invalid or shifts a sentinel.
    """
    hashed_df = df.withColumn("_text", text).withColumn(
        "_digest", F.hex(xxhash64("_text"))
    )
    sentinel = concat(lit('{"_seal":"'), "_digest", lit('"}'))
    envelope_json = concat(
        lit('{"items":['), sentinel, lit(","), "_text", lit(","), sentinel, lit("]}")
    )
    envelope_schema = columns(items=ArrayType(object_schema), corrupt=STRING)
    parsed_df = evaluate_once(
        hashed_df,
        _envelope=from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
    )

    opening, fields, closing = (get("_envelope.items", index) for index in range(3))
    sentinels_match = (opening["_seal"] == col("_digest")) & (
        closing["_seal"] == col("_digest")
    )
    return parsed_df.select(
        *df.columns,
        when(isnull("_envelope.corrupt") & sentinels_match, fields).alias("_fields"),
    )


def mark_malformed(df: DataFrame, document_col: str) -> DataFrame:
    """Add a `malformed` flag for the string or binary column `document_col`, without extracting any fields."""
    parsed_df = _parse_object(df, _decode_utf8(document_col), _build_string_schema())
    return parsed_df.withColumn("malformed", isnull("_fields")).drop("_fields")


def decode_quotes(
    df: DataFrame, document_col: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse `document_col` and add `malformed`, `price`, `currency`, `updated_at` and any `extra_fields`."""
    parsed_df = _parse_object(
        df,
        _decode_utf8(document_col),
        _build_string_schema("price", "currency", "updatedAt", *extra_fields),
    )
    fields = col("_fields")
    raw_price = fields["price"]
    # A JSON string can equal an overflow literal; only parsing the field as a double distinguishes the two.
    numeric_price = from_json(
        col(document_col).cast("string"), "price double", _STRICT_JSON_OPTIONS
    )["price"]
    is_overflow = raw_price.isin(*_OVERFLOW_LITERALS) & (
        F.abs(numeric_price) == math.inf
    )
    output_cols = {
        "malformed": fields.isNull(),
        "price": when(is_overflow, numeric_price).otherwise(parse_price(raw_price)),
        "currency": fields["currency"],
        "updated_at": fields["updatedAt"],
        **{name: fields[name] for name in extra_fields},
    }
    return parsed_df.withColumns(output_cols).drop("_fields")


def quotes_from_messages(messages_df: DataFrame) -> DataFrame:
    """Return the quotes from well-formed messages, using each message's partition and offset as `quote_id`."""
    quote_id = struct("msg_partition", "msg_offset").alias("quote_id")
    decoded_df = decode_quotes(messages_df, "payload").filter(~col("malformed"))
    return decoded_df.select(quote_id, "received_at", "price", "currency", "updated_at")


def explode_fields(df: DataFrame, document_col: str) -> DataFrame:
    """Explode well-formed documents to one row per top-level field, with `field_no`, `field_name` and `json_type`.

    An empty object produces one row with nulls in these columns.
    """
    # Prefix every string with a marker, since 1 and "1" are indistinguishable once parsed as strings.
    marked_json = regexp_replace(
        _decode_utf8(document_col), _STRING_LITERAL, f'"{_STRING_MARKER}$1"'
    )
    parsed_df = _parse_object(df, marked_json, MapType(STRING, STRING)).filter(
        isnotnull("_fields")
    )

    reversed_entries = reverse(map_entries("_fields"))
    keys = reverse(map_keys("_fields"))
    deduped_entries = F.filter(
        reversed_entries,
        lambda entry, index: array_position(keys, entry["key"]) == index + 1,
    )
    entries = when(
        size(array_distinct(keys)) == size("_fields"), reversed_entries
    ).otherwise(deduped_entries)

    first_char = substring("_entry.value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return parsed_df.select(
        *df.columns, posexplode_outer(entries).alias("field_no", "_entry")
    ).select(
        *df.columns,
        "field_no",
        substr("_entry.key", lit(2)).alias("field_name"),
        when(isnotnull("field_no"), json_type).alias("json_type"),
    )


def is_quote_file(path: Column) -> Column:
    """Check whether a path is a complete quote file; partial uploads and unrelated files have other suffixes."""
    return path.endswith(".json")


def decode_quote_files(files_df: DataFrame) -> DataFrame:
    """Add the quote columns and a `status` to raw files: `ignored`, `empty`, `malformed` or `ok`."""
    status = (
        when(~is_quote_file(col("file_path")), "ignored")
        .when(~col("malformed"), "ok")
        .when(trim_ascii(col("body")) == "", "empty")
        .otherwise("malformed")
    )
    return (
        decode_quotes(files_df, "body").withColumn("status", status).drop("malformed")
    )
