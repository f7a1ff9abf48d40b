"""Settings that affect job results. Performance-only settings are in `runtime.tuning`."""

from __future__ import annotations

from dataclasses import dataclass

MAIN_MODEL = "fraud_detector"
HISTORY_MODEL = "history_scorer"
FOREST_MODEL = "forest_scorer"
TOPIC_NAME = "transactions"


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings.

    Attributes:
        amount_low: Amounts below this are `Low`.
        amount_high: Amounts at or above this are `High`. Those in [`amount_low`, `amount_high`) are `Medium`.
        window: Number of preceding transactions in the rolling window.
        sunday_first: Number the days from Sunday instead of Monday. The weekend is always days 5 and 6,
            so it then means Friday and Saturday.
        pool_unknown_users: Let rows without a user share one history instead of having none.
    """

    amount_low: float = 10.0
    amount_high: float = 100.0
    window: int = 5
    sunday_first: bool = False
    pool_unknown_users: bool = False

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"window must be at least 1, not {self.window}")
        if self.amount_low > self.amount_high:
            raise ValueError("amount_low must not exceed amount_high")


@dataclass(frozen=True)
class DriftSettings:
    """Drift detection settings.

    Attributes:
        bins: Number of quantile bins for the baseline, before duplicate edges are merged.
        threshold: Population stability index (PSI) at or above which a feature is flagged as drifted.
        exact: Use exact quantiles as bin edges. If false, a comparison of two periods uses approximate quantiles
            to reduce shuffling, wherever the PSI error is guaranteed to be at most 0.01 plus 5%.
    """

    bins: int = 10
    threshold: float = 0.1
    exact: bool = True

    def __post_init__(self) -> None:
        if self.bins < 1:
            raise ValueError(f"bins must be at least 1, not {self.bins}")
