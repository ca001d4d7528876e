"""Aggregate forward returns for historical scores, picks, signals and price moves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickerloom.columns import BAR_KEY
from tickerloom.config import BlendWeights, GuardRules, TradeRules
from tickerloom.frames import create_small_df
from tickerloom.functions.scores import blended_score
from tickerloom.functions.signals import matching_tags, tags_or_default
from tickerloom.functions.trades import (
    BUY,
    in_bottom_quintiles,
    in_top_quintiles,
    is_buy,
    is_short,
)
from tickerloom.operators.guards import is_abnormal_move
from tickerloom.operators.ranking import exact_quantiles, groups_fit_in_memory
from tickerloom.operators.scoring import with_cross_rank

_LIMIT_COLUMNS = ["side", "tail_pct", "score_pct"]
_TAILS_SCHEMA = "blend string, is_top boolean, n_rows long, total double"
_DECILES = 10
_PERCENTILES = (5, 25, 50, 75, 95)
_SKETCH_ACCURACY = 500


def outcomes_by_side(picks: DataFrame) -> DataFrame:
    """Aggregate outcomes of picks with a non-null `quintile` by side, confidence and regime."""
    grouped = picks.groupBy("side", "confidence", "regime_name")
    return grouped.agg(count("*").alias("n_picks"), *_trade_outcomes())


def outcomes_by_limits(
    rankings: DataFrame,
    limits: Sequence[tuple[str, int, int]],
    rules: TradeRules = TradeRules(),
) -> DataFrame:
    """Return exactly one row of candidate counts and outcomes per (side, tail_pct, score_pct).

    The two percentages override that side's rank and score thresholds in `rules`. Each row is
    exploded only for the limits it meets, and the copies are aggregated before the shuffle.
    """

    def meets_limit(limit: Column) -> Column:
        buy = is_buy((100 - limit.tail_pct) / 100, limit.score_pct / 100, rules)
        short = is_short(limit.tail_pct / 100, limit.score_pct / 100, rules)
        return when(limit.side == BUY, buy).otherwise(short)

    limits_df = create_small_df(
        rankings.sparkSession, limits, "side string, tail_pct int, score_pct int"
    )
    max_tail_pct = max(tail_pct for _, tail_pct, _ in limits)
    outcomes = (
        rankings.where(
            f"cross_rank <= {max_tail_pct} / 100 OR cross_rank >= {100 - max_tail_pct} / 100"
        )
        .withColumn(
            "limits", limits_df.agg(collect_list(struct(*_LIMIT_COLUMNS))).scalar()
        )
        .select(
            "date",
            "quintile",
            "forward_return",
            inline(F.filter("limits", meets_limit)),
        )
        .groupBy(_LIMIT_COLUMNS)
        .agg(
            count("*").alias("n_candidates"),
            count_distinct("date").alias("n_dates"),
            *_trade_outcomes(),
        )
    )
    return limits_df.join(outcomes, _LIMIT_COLUMNS, "left").fillna(
        0, ["n_candidates", "n_dates", "n_judged"]
    )


def returns_by_decile(rankings: DataFrame) -> DataFrame:
    """Aggregate scores and forward returns by quarter and `cross_rank` decile."""
    # Comparing against each decile boundary is exact, whereas ceil(10 * cross_rank) is not.
    boundaries_exceeded = " + ".join(
        f"int(cross_rank > {k} / {_DECILES})" for k in range(1, _DECILES)
    )
    quarter_expr = "make_date(year(date), 3 * quarter(date) - 2, 1) AS quarter_start"
    return (
        rankings.where("quintile IS NOT NULL")
        .groupBy(expr(quarter_expr), expr(f"1 + {boundaries_exceeded} AS decile"))
        .agg(
            count("*").alias("n_rows"),
            avg("score").alias("mean_score"),
            avg("forward_return").alias("mean_forward_return"),
            _share_where(in_top_quintiles("quintile")).alias("top_share"),
        )
    )


def spreads_by_blend(
    scored: DataFrame,
    blends: Mapping[str, BlendWeights],
    rules: TradeRules = TradeRules(),
    n_tickers: int | None = None,
) -> DataFrame:
    """Return exactly one row per blend with the mean forward return of each daily ranking tail.

    `n_tickers` is an upper bound on rows per date. If it is small enough, counting them is skipped.
    """
    fits_in_memory = groups_fit_in_memory(scored, ["date"], n_tickers)
    tails = (_tails_by_date if fits_in_memory else _tails_by_slice)(
        scored, blends, rules
    )

    def build_spread_struct(name: str) -> Column:
        metrics = []
        for side, is_top in (("top", True), ("bottom", False)):
            in_tail = (col("blend") == name) & (col("is_top") == is_top)
            n_rows, total = (
                F.sum(when(in_tail, col(column))) for column in ("n_rows", "total")
            )
            metrics.append(coalesce(n_rows, lit(0)).alias(f"n_{side}"))
            metrics.append(try_divide(total, n_rows).alias(f"{side}_return"))
        return struct(lit(name).alias("blend"), *metrics)

    return tails.agg(array(*map(build_spread_struct, blends)).alias("blends")).select(
        inline("blends")
    )


def _tails_by_date(
    scored: DataFrame, blends: Mapping[str, BlendWeights], rules: TradeRules
) -> DataFrame:
    """Return tail totals per date as `_TAILS_SCHEMA`, ranking all blends with a single shuffle."""

    def sum_tails(day_pdf: pd.DataFrame) -> pd.DataFrame:
        totals = []
        for name in blends:
            rank = day_pdf[name].rank() / day_pdf[name].count()
            tail_masks = {True: rank >= rules.buy_rank, False: rank <= rules.short_rank}
            for is_top, mask in tail_masks.items():
                forward_returns = day_pdf["forward_return"][mask]
                totals.append(
                    (name, is_top, forward_returns.count(), forward_returns.sum())
                )
        return pd.DataFrame(totals, columns=["blend", "is_top", "n_rows", "total"])

    score_cols = [blended_score(blend).alias(name) for name, blend in blends.items()]
    # Repartition before scoring so the shuffle carries the score inputs, not one score per blend.
    by_date = scored.withColumn("day_no", unix_date("date")).repartition("day_no")
    grouped = by_date.select("day_no", "forward_return", *score_cols).groupBy("day_no")
    return grouped.applyInPandas(sum_tails, _TAILS_SCHEMA)


def _tails_by_slice(
    scored: DataFrame, blends: Mapping[str, BlendWeights], rules: TradeRules
) -> DataFrame:
    """Return unaggregated tail rows as `_TAILS_SCHEMA`, for dates too large to rank in one task."""
    score_cols = [blended_score(blend).alias(name) for name, blend in blends.items()]
    id_cols = [*BAR_KEY, "forward_return"]
    rescored = scored.select(*id_cols, *score_cols).unpivot(
        id_cols, list(blends), "blend", "score"
    )
    rank = col("cross_rank")
    tail_flags = array(
        when(rank >= rules.buy_rank, True), when(rank <= rules.short_rank, False)
    )
    labelled = with_cross_rank(rescored, "date", "blend").where(
        "forward_return IS NOT NULL"
    )
    tail_rows = labelled.withColumn("is_top", explode(array_compact(tail_flags)))
    return tail_rows.selectExpr(
        "blend", "is_top", "1L AS n_rows", "forward_return AS total"
    )


def outcomes_by_tag(features: DataFrame) -> DataFrame:
    """Aggregate outcomes by signal tag. A labelled bar counts under every tag that it matches."""
    tagged = features.where("quintile IS NOT NULL").withColumn("tags", matching_tags())
    return (
        tagged.withColumn("tag", explode(tags_or_default(col("tags"))))
        .groupBy("tag")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("ticker").alias("n_tickers"),
            avg("forward_return").alias("mean_forward_return"),
            _share_where(in_top_quintiles("quintile")).alias("top_share"),
            _share_where(in_bottom_quintiles("quintile")).alias("bottom_share"),
        )
    )


def post_move_returns_by_sector(
    features: DataFrame, rules: GuardRules = GuardRules()
) -> DataFrame:
    """Compute forward return statistics per sector after jumps, drops and ordinary bars."""
    direction = when(col("ret_1d") > 0, "jump").otherwise("drop")
    move_kind = when(is_abnormal_move(rules), direction).otherwise("ordinary")
    bars = features.where("forward_return IS NOT NULL").withColumn("kind", move_kind)
    group_cols = ["sector", "kind"]
    moments = bars.groupBy(group_cols).agg(
        count("*").alias("n_rows"),
        avg("forward_return").alias("mean_forward_return"),
        stddev_samp("forward_return").alias("sd_forward_return"),
    )
    return moments.join(
        exact_quantiles(bars, "forward_return", group_cols, [0.5]), group_cols
    ).selectExpr(
        *group_cols,
        "n_rows",
        "mean_forward_return",
        "quantiles[0] AS median_forward_return",
        "sd_forward_return",
    )


def estimate_percentiles(features: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Approximate five percentiles per sector and indicator, with at most 0.2% rank error."""
    probabilities = [percent / 100 for percent in _PERCENTILES]
    summaries = [
        struct(
            lit(name).alias("indicator"),
            count(name).alias("n_values"),
            percentile_approx(name, probabilities, _SKETCH_ACCURACY).alias("estimates"),
        )
        for name in indicators
    ]
    percentile_exprs = [
        f"estimates[{k}] AS p{percent:02}" for k, percent in enumerate(_PERCENTILES)
    ]
    return (
        features.groupBy("sector")
        .agg(array(*summaries).alias("summaries"))
        .select("sector", inline("summaries"))
        .where("n_values > 0")
        .selectExpr("sector", "indicator", "n_values", *percentile_exprs)
    )


def _trade_outcomes() -> list[Column]:
    """Return aggregate expressions over trades with a non-null `quintile`.

    A hit is a buy in the top two quintiles or a short in the bottom two.
    """
    is_hit = when(col("side") == BUY, in_top_quintiles("quintile")).otherwise(
        in_bottom_quintiles("quintile")
    )
    labelled_return = when(col("quintile").isNotNull(), col("forward_return"))
    return [
        count("quintile").alias("n_judged"),
        avg(labelled_return).alias("mean_forward_return"),
        _share_where(is_hit).alias("hit_rate"),
    ]


def _share_where(condition: Column) -> Column:
    """Return the fraction of rows where `condition` is true, ignoring rows where it is null."""
    return avg(condition.cast("double"))
