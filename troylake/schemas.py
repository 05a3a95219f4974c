"""Schemas for inputs and stored tables, and row-level lineage tags."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one field per keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


# Lineage tags: each row's source system and ingestion type.
LIVE_SOURCE = "gold_api"
LIVE_INGESTION = "stream"
HISTORY_SOURCE = "historical_csv"
HISTORY_INGESTION = "batch"

BASE_CURRENCY = "USD"
MAIN_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "EGP")

QUOTES = columns(
    quote_id=LONG,
    received_at=TIMESTAMP,
    price=DOUBLE,
    currency=STRING,
    updated_at=STRING,
    note=STRING,
)
QUOTE_MESSAGES = columns(msg_offset=LONG, received_at=TIMESTAMP, payload=BINARY)
QUOTE_FILES = columns(file_path=STRING, landed_at=TIMESTAMP, body=STRING)
COMPACTED_FILES = columns(
    file_path=STRING, landed_at=TIMESTAMP, landed_month=STRING, body=STRING
)

MESSAGE_POSITION = columns(msg_partition=INT, msg_offset=LONG, received_at=TIMESTAMP)
LANDED_MESSAGES = columns(MESSAGE_POSITION, document=STRING)
REJECTED_MESSAGES = columns(MESSAGE_POSITION, payload=BINARY)

HISTORY_FILES = columns(file_id=LONG, delivered_at=TIMESTAMP, body=STRING)
HISTORY_PREPARED = columns(
    event_date=STRING, gold_price=STRING, source=STRING, ingestion_type=STRING
)
HISTORY_WIDE = columns(
    delivery_id=LONG,
    line_no=LONG,
    delivered_at=TIMESTAMP,
    date_text=STRING,
    **{currency.lower(): STRING for currency in MAIN_CURRENCIES},
    price=STRING,
)

OBSERVATION = columns(
    event_date=DATE,
    gold_price=DOUBLE,
    currency=STRING,
    source=STRING,
    ingestion_type=STRING,
)
LOADED_PRICES = columns(OBSERVATION, ingestion_timestamp=TIMESTAMP)
SILVER = columns(LOADED_PRICES, year=INT, month=INT, quarter=INT)

DIM_DATE = columns(date_id=INT, full_date=DATE, day=INT, month=INT, year=INT)
DIM_TIME = columns(time_id=INT, hour=INT, minute=INT, second=INT, full_time=STRING)
DIM_CURRENCY = columns(currency_id=INT, currency_name=STRING, symbol=STRING)
FACT = columns(
    date_id=INT,
    time_id=INT,
    currency_id=INT,
    price=DOUBLE,
    exchangeRate=DecimalType(2, 1),
)
FLAT_FACT = columns(
    date_id=INT,
    price=DOUBLE,
    currency=STRING,
    source=STRING,
    ingestion_type=STRING,
    ingestion_timestamp=TIMESTAMP,
)
