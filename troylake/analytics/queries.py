"""Named price analytics queries over a lake snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troylake.analytics import (
    clipping,
    comovement,
    dashboard,
    estimates,
    indicators,
    intraday,
    rates,
    thinning,
)
from troylake.operators.cleaning import build_silver, timed_observations
from troylake.operators.series import daily_prices, distinct_ticks
from troylake.plans.raw_zone import read_well_formed_files
from troylake.session import scratch_folder
from troylake.sources.snapshot import read_input

# Default date range for the dashboard's trend page.
TREND_START = date(2022, 7, 1)
TREND_END = date(2023, 12, 31)


def _read_daily_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    return daily_prices(read_input(spark, snapshot, "loaded_prices"))


def _read_ticks(spark: SparkSession, snapshot: str) -> DataFrame:
    return distinct_ticks(read_input(spark, snapshot, "quotes"))


def current_price(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest price per currency across live quotes and historical data."""
    quotes_df = read_input(spark, snapshot, "quotes")
    history_df = read_input(spark, snapshot, "history_prepared")
    return dashboard.current_price(timed_observations(quotes_df, history_df))


def price_trend(
    spark: SparkSession,
    snapshot: str,
    start: date | None = TREND_START,
    end: date | None = TREND_END,
) -> DataFrame:
    """Compute the mean, low and high price per currency and day within a date range."""
    return dashboard.price_trend(
        read_input(spark, snapshot, "loaded_prices"), start, end
    )


def daily_movement(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each day's absolute and percent change from the previous observed day."""
    return dashboard.daily_movement(_read_daily_prices(spark, snapshot))


def monthly_average(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the mean price per currency and calendar month."""
    return dashboard.monthly_average(_read_daily_prices(spark, snapshot))


def quarterly_analysis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize the price level, range and change per currency and quarter."""
    return dashboard.quarterly_analysis(_read_daily_prices(spark, snapshot))


def currency_analysis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the data coverage, price range and symbol of each currency."""
    return dashboard.currency_analysis(_read_daily_prices(spark, snapshot))


def kpi_cards(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute KPIs per currency: current price, latest change, and all-time high, low and mean."""
    return dashboard.kpi_cards(_read_daily_prices(spark, snapshot))


def calendar_drilldown(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up prices per currency at the month, quarter, year and all-time levels."""
    return dashboard.calendar_drilldown(_read_daily_prices(spark, snapshot))


def monthly_currency_matrix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Pivot the monthly mean prices of the main currencies into one column per currency."""
    return dashboard.monthly_currency_matrix(_read_daily_prices(spark, snapshot))


def year_over_year(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare monthly mean prices year over year, and include the year-to-date mean."""
    return dashboard.year_over_year(_read_daily_prices(spark, snapshot))


def period_returns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute returns per currency for the trailing week, month, quarter and year, and year to date."""
    return dashboard.period_returns(_read_daily_prices(spark, snapshot))


def filled_daily_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fill gaps in the daily price series, returning both forward-filled and interpolated prices."""
    return indicators.filled_daily_prices(_read_daily_prices(spark, snapshot))


def moving_averages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the 50-day and 200-day moving averages and their crossovers."""
    return indicators.moving_averages(_read_daily_prices(spark, snapshot))


def exponential_moving_averages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the 12-day and 26-day exponential moving averages."""
    return indicators.exponential_moving_averages(_read_daily_prices(spark, snapshot))


def rolling_volatility(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute annualized volatility over a rolling window of 20 daily returns."""
    return indicators.rolling_volatility(_read_daily_prices(spark, snapshot))


def max_drawdown(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each currency's maximum drawdown and its recovery date."""
    return indicators.max_drawdown(_read_daily_prices(spark, snapshot))


def record_highs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the days on which a currency set a new all-time high."""
    return indicators.record_highs(_read_daily_prices(spark, snapshot))


def yearly_trend_fit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fit a growth trend line per currency and year."""
    return indicators.yearly_trend_fit(_read_daily_prices(spark, snapshot))


def currency_return_correlation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the correlation of weekly returns for each pair of currencies."""
    return comovement.return_correlations(_read_daily_prices(spark, snapshot))


def currency_blocs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group correlated currencies into connected components."""
    return comovement.currency_blocs(_read_daily_prices(spark, snapshot))


def daily_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate live quotes into OHLC candles per currency and day."""
    return intraday.daily_candles(_read_ticks(spark, snapshot))


def time_weighted_daily_price(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP)."""
    return intraday.time_weighted_daily_price(_read_ticks(spark, snapshot))


def largest_tick_moves(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the ten largest tick-to-tick price moves per currency."""
    return intraday.largest_tick_moves(_read_ticks(spark, snapshot))


def price_spikes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return ticks that deviate by more than 5% from the median of the surrounding ticks."""
    return intraday.price_spikes(_read_ticks(spark, snapshot))


def price_validity_periods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the validity interval of each price."""
    return intraday.price_validity_periods(_read_ticks(spark, snapshot))


def monthly_price_quartiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the exact median and quartiles of live prices per currency and month."""
    return intraday.monthly_price_quartiles(_read_ticks(spark, snapshot))


def trailing_day_range(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each tick with its currency's low, high and tick count over a trailing 24-hour window."""
    ranges_df = intraday.trailing_range(_read_ticks(spark, snapshot))
    return ranges_df.withColumnsRenamed(
        {name: f"{name}_24h" for name in ("low", "high", "ticks")}
    )


def significant_price_moves(spark: SparkSession, snapshot: str) -> DataFrame:
    """Downsample to ticks that moved at least 1% from the last retained tick."""
    return thinning.significant_price_moves(_read_ticks(spark, snapshot))


def sigma_clipped_daily_price(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute daily mean prices after sigma clipping outliers until convergence."""
    return clipping.sigma_clipped_daily_price(_read_ticks(spark, snapshot))


def implied_exchange_rates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Derive the USD exchange rate for each non-USD tick from an as-of join with USD ticks."""
    return rates.implied_exchange_rates(_read_ticks(spark, snapshot))


def daily_exchange_rates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Derive each currency's USD exchange rate from the silver table's daily mean prices."""
    return rates.daily_exchange_rates(_read_daily_prices(spark, snapshot))


def approx_price_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute approximate price quantiles per currency and year."""
    return estimates.price_quantiles(read_input(spark, snapshot, "quotes"))


def approx_distinct_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct price counts per currency, by month and overall, from stored sketches."""
    sketch_table = estimates.sketch_table(
        spark, scratch_folder(spark, "price-sketches")
    )
    sketch_table.replace(
        estimates.monthly_price_sketches(read_input(spark, snapshot, "quotes"))
    )
    return estimates.distinct_prices(sketch_table.read())


def approx_stuck_quotes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the feed's most frequent (currency, price) pairs, which can indicate a stale cache."""
    return estimates.stuck_quotes(read_input(spark, snapshot, "quotes"))


def sample_quotes_by_currency(
    spark: SparkSession, snapshot: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of 100 raw quotes per currency."""
    return estimates.sample_by_currency(
        read_input(spark, snapshot, "quotes"), seed=seed
    )
