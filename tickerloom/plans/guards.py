"""Jobs that classify the market regime and flag stocks to exclude from ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.config import RunSettings
from tickerloom.operators.guards import blocked_rows, latest_moves
from tickerloom.operators.regime import regime_as_of, regimes_by_bar
from tickerloom.plans.market import Market
from tickerloom.storage.scratch import keeping_result_only


def market_regime(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Classify the market on the run date as trending up, volatile and falling, or choppy."""
    return regime_as_of(
        Market(spark, data_dir).index_bars, settings.run_date, settings.regime
    )


def regime_history(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Classify the regime of every market index on every date, for historical analysis."""
    return regimes_by_bar(Market(spark, data_dir).index_bars, settings.regime)


def abnormal_moves(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Flag the stocks, listed or not, with a large move on heavy volume in their last five bars."""
    bars = Market(spark, data_dir).bars
    return latest_moves(bars.filter(bars.date <= settings.run_date), settings.guards)


def earnings_proximity(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Flag the stocks, listed or not, that report earnings within seven days of the run."""
    return Market(spark, data_dir, settings).earnings_flags


@keeping_result_only
def blocked_tickers(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """List the otherwise eligible stocks that a guard blocks today, each with one reason."""
    return blocked_rows(Market(spark, data_dir, settings).guarded_snapshot())


JOBS = (
    market_regime,
    regime_history,
    abnormal_moves,
    earnings_proximity,
    blocked_tickers,
)
