"""Daily jobs that rank stocks, select picks and publish the results.

Jobs score with the model saved at `model_path`, defaulting to the `model_trees` table. All use the
fallback ticker list if the listing can't be read, and `inputs` can point them at another listing
or at stored bars.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tickerloom.columns import RANKING_COLUMNS
from tickerloom.config import FitSettings, Lexicon, RunInputs, RunSettings
from tickerloom.dates import monday_of, weekdays
from tickerloom.frames import with_constants
from tickerloom.model.fitting import FittedModel
from tickerloom.model.store import MODEL_FILE, fit_and_save, load_model
from tickerloom.operators.bars import bar_versions, bars_as_of
from tickerloom.operators.features import filter_trainable
from tickerloom.operators.scoring import with_approximate_cross_rank
from tickerloom.operators.split import split_in_time
from tickerloom.parallel import JobPool, map_concurrently
from tickerloom.plans.market import Market, open_market
from tickerloom.plans.run import DailyRun
from tickerloom.sources.tables import has_table
from tickerloom.storage import files
from tickerloom.storage.buckets import stage_by_ticker, estimate_task_count
from tickerloom.storage.run_history import RunHistory
from tickerloom.storage.scratch import (
    keeping_result_only,
    resolve_output_dir,
    scratch_scope,
    stage,
)
from tickerloom.storage.sinks import write_csv, write_document, write_table

# The briefing shows more picks than the report and counts only the strongest sentiment keywords.
BRIEFING_SETTINGS = RunSettings(
    picks_per_side=10,
    lexicon=Lexicon(
        positive=("upgrade", "beat", "strong", "buy", "bullish"),
        negative=("downgrade", "miss", "weak", "sell", "bearish"),
    ),
)

_REPORT_FILE = "report.json"
_PAST_RANKINGS_SCHEMA = (
    "ticker string, bar_date date, regime_name string, score double, cross_rank double"
)


@scratch_scope()
def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    fit: FitSettings = FitSettings(),
    force_training: bool = False,
    json_report: bool = False,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Train, validate and save a model if none exists, then rank every tradable stock.

    The model is saved as `model.json` in the output directory; `force_training` overwrites it. The
    returned rankings include its validation `accuracy` and `hit_rate`. Every run overwrites
    `rankings`, `rankings_csv`, `picks` and `blocked`. Set `json_report` to also publish the daily
    report. Interrupted training resumes from its last checkpoint.
    """
    out = resolve_output_dir(spark, output_dir)
    market = open_market(spark, data_dir, settings, inputs)
    path = f"{out}/{MODEL_FILE}"
    if force_training or not files.exists(spark, path):
        market, fitted = _train(market, fit, path)
    else:
        fitted = load_model(spark, path)
    rankings = _publish_all(DailyRun.score(market, fitted.model), out, json_report)
    metrics = fitted.validation
    return with_constants(
        rankings, {"accuracy": metrics.accuracy, "hit_rate": metrics.hit_rate}
    )


@scratch_scope()
def daily_briefing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = BRIEFING_SETTINGS,
    fit: FitSettings = FitSettings(),
    force_training: bool = False,
    json_report: bool = False,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Run the daily pipeline and write the picks and all blocked stocks to the `briefing` table.

    Scores with `model.json` in the output directory, falling back to the `model_trees` table.
    Trains only if neither exists or `force_training` is set. Also writes the same outputs as
    `train_and_score`.
    """
    out = resolve_output_dir(spark, output_dir)
    market = open_market(spark, data_dir, settings, inputs)
    path = f"{out}/{MODEL_FILE}"
    model_exists = files.exists(spark, path)
    if force_training or not (
        model_exists or has_table(spark, data_dir, "model_trees")
    ):
        market, fitted = _train(market, fit, path)
        run = DailyRun.score(market, fitted.model)
    else:
        run = _score(market, path if model_exists else None)
    _publish_all(run, out, json_report)
    return write_table(run.briefing(), f"{out}/briefing").orderBy(
        col("section") == "blocked", "section", "rank"
    )


@scratch_scope()
def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Rank every tradable stock with the saved model. Overwrites `rankings` and `rankings_csv`."""
    run = _score(open_market(spark, data_dir, settings, inputs), model_path)
    return _publish_rankings(run, resolve_output_dir(spark, output_dir))


def score_with_fallback_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    listing_path: str | None = None,
) -> DataFrame:
    """Rank the stocks in an incoming listing, or in the fallback list if it can't be read.

    The listing is read from `listing_path`, by default `incoming/constituents.parquet` in the
    data directory. The fallback list has no sectors, so its tickers form a single group.
    """
    inputs = RunInputs(listing_path or f"{data_dir}/incoming/constituents.parquet")
    return score_with_saved_model(
        spark, data_dir, output_dir, settings, model_path, inputs
    )


@keeping_result_only
def approx_cross_rank(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Score each tradable stock and approximate its percentile rank to within 0.5 points."""
    run = _score(open_market(spark, data_dir, settings, inputs), model_path)
    return with_approximate_cross_rank(run.tradable.select("ticker", "score"))


@keeping_result_only
def trade_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """List all stocks that pass today's buy or short rules, including regime-capped shorts."""
    run = _score(open_market(spark, data_dir, settings, inputs), model_path)
    return run.candidates.select(
        "ticker", "side", "score", "cross_rank", "confidence", "capped"
    )


@keeping_result_only
def candidate_sentiment(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Add quote page sentiment scores to today's shortlisted candidates."""
    run = _score(open_market(spark, data_dir, settings, inputs), model_path)
    output_cols = ["ticker", "side", "score", "shortlisted", "sentiment_score"]
    return run.informed_candidates.select(output_cols)


@scratch_scope()
def daily_picks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Select the day's top buys and shorts, each with confidence, reasons and news sentiment.

    Overwrites the `picks` and `blocked` tables, and logs the regime and the size of the run.
    """
    run = _score(open_market(spark, data_dir, settings, inputs), model_path)
    return _publish_picks(run, resolve_output_dir(spark, output_dir)).orderBy(
        "side", "rank"
    )


@scratch_scope()
def publish_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    report_path: str | None = None,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Run the daily pipeline and publish the rankings and a JSON report for a dashboard.

    The report is written to `report_path`, by default `report.json` in the output directory, then
    read back and returned.
    """
    out = resolve_output_dir(spark, output_dir)
    run = _score(open_market(spark, data_dir, settings, inputs), model_path)
    with JobPool(spark) as pool:
        report_future = pool.submit(run.report)
        _publish_rankings(run, out)
    run.log_summary()
    return write_document(
        report_future.result(), report_path or f"{out}/{_REPORT_FILE}"
    )


@keeping_result_only
def run_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    inputs: RunInputs = RunInputs(),
) -> DataFrame:
    """Report the pipeline stage each listed ticker reached today, to explain every exclusion.

    Also works when no ticker is eligible, which is when this diagnostic is most useful.
    """
    market = open_market(spark, data_dir, settings, inputs)
    model = market.saved_model(model_path)
    return DailyRun.score(
        market.with_staged_bars(), model, require_eligible=False
    ).funnel()


@scratch_scope()
def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    model_path: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    redo: bool = False,
    listing_path: str | None = None,
) -> DataFrame:
    """Backfill the weekday runs from `first_date` to `last_date` using point-in-time bars.

    The range defaults to the run's week to date. Rankings are stored by run date in
    `past_rankings`. Completed dates are skipped unless `redo` is set, so an interrupted backfill
    can be resumed.
    """
    last_date = last_date or settings.run_date
    first_date = first_date or monday_of(last_date)
    history = RunHistory(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/past_rankings",
        _PAST_RANKINGS_SCHEMA,
    )
    completed_dates = [] if redo else history.finished_dates()
    pending_dates = [
        day for day in weekdays(first_date, last_date) if day not in completed_dates
    ]
    if pending_dates:
        current_market = open_market(spark, data_dir, settings, RunInputs(listing_path))
        _backfill_runs(current_market, model_path, pending_dates, history)
    return history.read().filter(col("run_date").between(first_date, last_date))


def _backfill_runs(
    current_market: Market,
    model_path: str | None,
    days: list[date],
    history: RunHistory,
) -> None:
    model = current_market.saved_model(model_path)
    settings = current_market.settings
    in_date_range = col("date").between(settings.on(days[0]).first_bar_date, days[-1])
    feed = current_market.table("daily_bars").filter(in_date_range)
    versions = bar_versions(feed, days[0], settings.run_at.time())
    versions = stage_by_ticker(versions, "versions", estimate_task_count(feed))
    historical_market = replace(current_market, as_known_then=True, bucketed=True)

    @scratch_scope()
    def backfill_day(day: date) -> None:
        market = replace(
            historical_market,
            settings=settings.on(day),
            given_bars=bars_as_of(versions, day),
        )
        run = DailyRun.score(market, model, require_eligible=False)
        history.write(day, run.rankings.withColumn("regime_name", lit(run.regime_name)))

    map_concurrently(current_market.spark, backfill_day, days)


def _train(market: Market, fit: FitSettings, path: str) -> tuple[Market, FittedModel]:
    """Fit and save a model. The returned market reuses the staged features for scoring."""
    market, features = market.with_staged_features(require_rows=True)
    return market, fit_and_save(split_in_time(filter_trainable(features)), fit, path)


def _score(market: Market, model_path: str | None) -> DailyRun:
    return DailyRun.score(market, market.saved_model(model_path))


def _publish_all(run: DailyRun, out: str, json_report: bool) -> DataFrame:
    """Write rankings, picks, blocked stocks and, optionally, the report. Return the rankings."""
    with JobPool(run.market.spark) as pool:
        rankings_future = pool.submit(_publish_rankings, run, out)
        _publish_picks(run, out)
        if json_report:
            write_document(run.report(), f"{out}/{_REPORT_FILE}")
    return rankings_future.result()


def _publish_rankings(run: DailyRun, out: str) -> DataFrame:
    rankings = write_table(run.rankings.select(*RANKING_COLUMNS), f"{out}/rankings")
    sorted_rankings = rankings.orderBy(desc("score"), "ticker")
    write_csv(sorted_rankings, f"{out}/rankings_csv")
    return sorted_rankings


def _publish_picks(run: DailyRun, out: str) -> DataFrame:
    run.log_summary()
    write_table(run.blocked, f"{out}/blocked")
    return write_table(run.picks, f"{out}/picks")


JOBS = (
    train_and_score,
    daily_briefing,
    score_with_saved_model,
    score_with_fallback_list,
    approx_cross_rank,
    trade_candidates,
    candidate_sentiment,
    daily_picks,
    publish_daily_report,
    run_funnel,
    catch_up_missed_runs,
)
