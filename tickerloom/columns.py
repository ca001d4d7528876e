"""Column name groups shared across jobs."""

BAR_KEY = ("ticker", "date")
PRICE_FIELDS = ("open", "high", "low", "close", "volume")

MOMENTUM_FEATURES = (
    "ret_1d",
    "ret_3d",
    "ret_5d",
    "ret_10d",
    "ret_20d",
    "accel_5v20",
    "gap",
)
REVERSION_FEATURES = ("rsi_5", "rsi_14", "bb_position", "dist_5d_high", "dist_20d_high")
VOLUME_FEATURES = (
    "vol_ratio_5_20",
    "vol_spike",
    "obv_slope",
    "vol_price_div",
    "vwap_dist",
)
VOLATILITY_FEATURES = ("atr_pct", "intraday_range", "vol_compression", "close_in_range")
PEER_FEATURES = (
    "sector_ret_3d",
    "sector_breadth",
    "rank_in_sector",
    "spy_ret_3d",
    "sector_vs_market",
)
CONTEXT_FEATURES = ("regime", "bounce_score", "news_flag", "sentiment_score")

# Features that depend only on a single ticker's bars.
TICKER_FEATURES = (
    MOMENTUM_FEATURES + REVERSION_FEATURES + VOLUME_FEATURES + VOLATILITY_FEATURES
)
CORE_FEATURES = TICKER_FEATURES + PEER_FEATURES
# Order matters: saved trees reference features by their index in this tuple.
MODEL_FEATURES = CORE_FEATURES + CONTEXT_FEATURES

N_CLASSES = 5
PROBABILITIES = tuple(f"p{class_idx}" for class_idx in range(N_CLASSES))

RANKING_COLUMNS = (
    "ticker",
    "score",
    "model_score",
    "momentum",
    "bounce_score",
    "sector",
    "signal",
    "ret_3d",
    "ret_20d",
    "rsi_5",
    "vol_spike",
    "sentiment_score",
    "cross_rank",
)
