"""Column expressions for currency keys, symbols and canonical codes."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, pandas_udf, when

from troylake.functions.text import ASCII_SPACE
from troylake.schemas import STRING

# Display symbols by exact currency name, and the placeholder shown for every other name.
SYMBOLS = {"USD": "$", "EGP": "E£"}
UNKNOWN_SYMBOL = "Symbol"

CODE_PATTERN = "[A-Z]{3}"

_INT_MIN = -(2**31)


def currency_key(name: Column) -> Column:
    """Return the absolute Murmur3 hash of the exact name, preserving nulls. `_INT_MIN` is kept to avoid overflow."""
    hashed = F.hash(name)
    return when(
        name.isNotNull(), when(hashed == _INT_MIN, hashed).otherwise(F.abs(hashed))
    )


def currency_symbol(name: Column) -> Column:
    """Return the display symbol of a currency, preserving nulls."""
    symbol_cases = [
        when(name == currency, symbol) for currency, symbol in SYMBOLS.items()
    ]
    return coalesce(*symbol_cases, when(name.isNotNull(), UNKNOWN_SYMBOL))


def is_currency_code(name: Column) -> Column:
    """Check whether `name` is exactly three uppercase ASCII letters."""
    return name.rlike(rf"\A{CODE_PATTERN}\z")


@pandas_udf(STRING)
def canonical_code(spellings: pd.Series) -> pd.Series:
    """NFKC-normalize, trim and uppercase currency codes. Uses a UDF because Spark has no Unicode normalization."""
    return spellings.str.normalize("NFKC").str.strip(ASCII_SPACE).str.upper()
