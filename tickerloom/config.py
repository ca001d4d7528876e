"""Immutable settings for runs, training and streaming. Use `replace` to override fields."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

# Calendar days loaded on top of the requested years, so that indicators can warm up.
WARM_UP_DAYS = 60
# Maximum depth at which the scorer's leaf indices fit in 16 bits.
MAX_TREE_DEPTH = 15
# Bounds the state of a training pass, which keeps a sum for each pair of leaves in a class.
_LEAVES_PER_PASS = 2048
# Default forward-return horizon, in bars.
LABEL_HORIZON = 5


@dataclass(frozen=True)
class BlendWeights:
    """Weights of the three components of a stock's score."""

    model: float = 0.55
    momentum: float = 0.25
    bounce: float = 0.20


@dataclass(frozen=True)
class EligibilityRules:
    """Minimum history and mean daily volume required to rank a ticker."""

    min_bars: int = 100
    min_volume: float = 1_000_000.0


@dataclass(frozen=True)
class GuardRules:
    """Thresholds for excluding stocks likely driven by news rather than technicals."""

    move_return: float = 0.05
    move_volume_spike: float = 3.0
    move_lookback_bars: int = 5
    move_min_bars: int = 25
    earnings_days: int = 7


@dataclass(frozen=True)
class RegimeRules:
    """Benchmark index and thresholds for classifying the market regime."""

    index_ticker: str = "SPY"
    lookback_days: int = 60
    trend_return: float = 0.02
    calm_volatility: float = 0.012


@dataclass(frozen=True)
class TradeRules:
    """Buy and short thresholds for ranked stocks. The short criteria are stricter."""

    buy_rank: float = 0.90
    buy_score: float = 0.60
    buy_bounce: float = 0.6
    short_rank: float = 0.10
    short_score: float = 0.25
    short_drawdown: float = -0.10
    short_bounce: float = 0.4
    falling_market_shorts: int = 3
    sentiment_shortlist: int = 20


@dataclass(frozen=True)
class Lexicon:
    """Lowercase keywords that indicate positive or negative headline sentiment.

    Keywords match as substrings: `beat` matches `beats`, but `cut` also matches `executive`.
    """

    positive: tuple[str, ...] = (
        "above",
        "beat",
        "bullish",
        "buy",
        "growth",
        "outperform",
        "positive",
        "raised",
        "strong",
        "upgrade",
    )
    negative: tuple[str, ...] = (
        "bearish",
        "below",
        "cut",
        "decline",
        "downgrade",
        "miss",
        "negative",
        "sell",
        "underperform",
        "weak",
    )

    def __post_init__(self) -> None:
        if not all(
            word and word == word.lower() for word in (*self.positive, *self.negative)
        ):
            raise ValueError("keywords must be in lower case and not empty")


@dataclass(frozen=True)
class RunSettings:
    """Settings for a daily run. `run_at` is a naive UTC datetime; no job reads the wall clock."""

    run_at: datetime = datetime(2024, 6, 13, 21, 30)
    years: int = 2
    picks_per_side: int = 5
    horizon: int = LABEL_HORIZON
    lexicon: Lexicon = Lexicon()
    blend: BlendWeights = BlendWeights()
    eligibility: EligibilityRules = EligibilityRules()
    guards: GuardRules = GuardRules()
    regime: RegimeRules = RegimeRules()
    trades: TradeRules = TradeRules()

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is not None:
            raise ValueError("run_at must be a UTC clock time without a zone")
        if min(self.years, self.picks_per_side, self.horizon) < 1:
            raise ValueError("years, picks_per_side and horizon must be at least 1")

    @property
    def run_date(self) -> date:
        return self.run_at.date()

    @property
    def first_bar_date(self) -> date:
        return self.run_date - timedelta(days=365 * self.years + WARM_UP_DAYS)

    def on(self, run_date: date) -> RunSettings:
        """Return a copy of these settings for `run_date`, keeping the time of day."""
        return replace(self, run_at=datetime.combine(run_date, self.run_at.time()))


@dataclass(frozen=True)
class RunInputs:
    """Optional overrides for the input tables in a daily run's data directory.

    `listing_path` points to a newly delivered listing. `bars_dir` is the output directory of
    `current_bars` or `bars_upsert`, whose stored bars are used instead of the raw feed.
    """

    listing_path: str | None = None
    bars_dir: str | None = None


@dataclass(frozen=True)
class FitSettings:
    """Gradient boosting hyperparameters. Each boosting round adds one tree per class.

    Splits are chosen on a `row_share` sample of the rows, each considering `feature_share` of the
    features. Leaves are fitted on all rows with `l1` and `l2` regularization. The splits for
    `rounds_per_pass` rounds are chosen together on one sample to reduce passes over the data.
    """

    rounds: int = 400
    max_depth: int = 5
    learning_rate: float = 0.05
    min_leaf_rows: int = 100
    feature_share: float = 0.7
    seed: int = 7
    row_share: float = 0.7
    l1: float = 0.1
    l2: float = 1.0
    rounds_per_pass: int = 40

    def __post_init__(self) -> None:
        if (
            min(self.rounds, self.rounds_per_pass) < 1
            or not 1 <= self.max_depth <= MAX_TREE_DEPTH
        ):
            raise ValueError(
                f"rounds must be at least 1 and max_depth from 1 to {MAX_TREE_DEPTH}"
            )

    @property
    def pass_length(self) -> int:
        """Effective rounds per pass: `rounds_per_pass`, capped for very deep trees."""
        return min(self.rounds_per_pass, max(_LEAVES_PER_PASS >> self.max_depth, 1))


@dataclass(frozen=True)
class StreamSettings:
    """Trigger settings. Without `poll_seconds`, a stream processes available files and stops."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None
