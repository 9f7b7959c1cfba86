"""Settings for a forecasting run and the column lists derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from shelfcast.columns import MONTH_COL, YEAR_COL, label, relative_col_name, rolling
from shelfcast.functions.seasonal import SEASONAL_COLS


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one family of gradient-boosted trees.

    Attributes:
        loss: ``squared`` estimates the conditional mean, ``absolute`` the median.
        rate: Learning rate applied to each tree.
        depth: Maximum tree depth.
        bins: Maximum number of quantile bins per feature; splits fall on bin boundaries.
        patience: Rounds without an improvement in validation error before early stopping.
        min_leaf_rows: Minimum number of training rows per leaf.
        input_share: Fraction of the features considered at each split.
        round_cap: Maximum number of boosting rounds; overrides ``Settings.round_cap`` if set.
        max_leaves: Optional limit on leaves per tree, in addition to the depth limit.
        l1: L1 regularization, subtracted from the magnitude of a leaf's residual sum.
        l2: L2 regularization, added to the row count by which that sum is divided.
    """

    loss: str
    rate: float
    depth: int
    bins: int
    patience: int
    min_leaf_rows: int = 1
    input_share: float = 1.0
    round_cap: int | None = None
    max_leaves: int | None = None
    l1: float = 0.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        if self.loss not in ("squared", "absolute"):
            raise ValueError("loss must be squared or absolute")
        for name in ("rate", "input_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        minimums = {
            "depth": 1,
            "bins": 2,
            "patience": 1,
            "min_leaf_rows": 1,
            "round_cap": 1,
        }
        for name, bound in (minimums | {"max_leaves": 2, "l1": 0, "l2": 0}).items():
            if getattr(self, name) is not None and getattr(self, name) < bound:
                raise ValueError(f"{name} must be at least {bound}")
        # A bin index is stored in one byte, and a node ID uses one bit per tree level.
        for name, bound in {"bins": 256, "depth": 29}.items():
            if getattr(self, name) > bound:
                raise ValueError(f"{name} must be at most {bound}")


DEFAULT_TREES = {
    # Low learning rate with many leaves.
    "deep": TreeSettings(
        "squared",
        rate=0.008,
        depth=7,
        bins=63,
        patience=5,
        min_leaf_rows=25,
        input_share=0.85,
        max_leaves=125,
        l1=0.5,
        l2=0.5,
    ),
    # Higher learning rate with depth-limited trees.
    "depthwise": TreeSettings(
        "squared", rate=0.02, depth=6, bins=100, patience=10, l2=1.0
    ),
    # Estimates the conditional median, which is robust to outliers from bulk orders.
    "absolute": TreeSettings("absolute", rate=0.02, depth=6, bins=100, patience=10),
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a forecasting run.

    Attributes:
        measures: Measures to model. The first is the demand to forecast; predictions of the
            others are the input features of the meta learners.
        horizon: Forecast horizon, in periods.
        lookback: Number of periods that share their labels and form the scoring context.
        folds: Number of cross-validation folds.
        seed: Random seed for row sampling and model training.
        windows: Rolling median window sizes, in periods.
        vocabulary_share: Fraction of the sales rows sampled to fit the vocabulary.
        components: Number of principal components, each of which selects one feature.
        families: Model families in the ensemble: names from ``trees``, or ``linear``.
        trees: Boosted tree hyperparameters, keyed by family name.
        round_cap: Maximum number of boosting rounds per model, which bounds training time.
        snapshot_rounds: Checkpoint interval, in rounds, for models that are still improving.
        parallel_fits: Maximum number of concurrent linear model fits or model loads.
        partition_rows: Maximum number of training rows that are sorted into blocks together.
        impute_labels: Whether to impute missing labels like features instead of ignoring them.
        mask_labels: Whether to also mask the labels of out-of-vocabulary items.
        backtest_stride: Number of periods by which each successive backtest window expands.
        multiline_csv: Whether quoted CSV fields may contain line breaks.
    """

    measures: tuple[str, ...] = ("sellin", "sellout")
    horizon: int = 4
    lookback: int = 1
    folds: int = 3
    seed: int = 1121
    windows: tuple[int, ...] = (6, 9)
    vocabulary_share: float = 0.95
    components: int = 15
    families: tuple[str, ...] = ("deep", "depthwise", "absolute")
    trees: Mapping[str, TreeSettings] = field(
        default_factory=DEFAULT_TREES.copy, hash=False
    )
    round_cap: int = 30
    snapshot_rounds: int = 100
    parallel_fits: int = 18
    partition_rows: int = 250_000
    impute_labels: bool = True
    mask_labels: bool = False
    backtest_stride: int = 4
    multiline_csv: bool = False

    def __post_init__(self) -> None:
        count_fields = "horizon", "lookback", "components", "round_cap", "parallel_fits"
        for name in (
            *count_fields,
            "snapshot_rounds",
            "partition_rows",
            "backtest_stride",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("measures", "families"):
            values = getattr(self, name)
            if not values or len(set(values)) < len(values):
                raise ValueError(f"{name} must be one or more distinct names")
        if self.folds < 2:
            raise ValueError("folds must be at least 2")
        if any(window < 1 for window in self.windows):
            raise ValueError("windows must span at least 1 period")
        if not 0 < self.vocabulary_share <= 1:
            raise ValueError("vocabulary_share must be above 0 and at most 1")

    @property
    def demand(self) -> str:
        """The target measure of the final forecast."""
        return self.measures[0]

    @property
    def steps(self) -> range:
        """The zero-based forecast steps."""
        return range(self.horizon)

    @property
    def final_step(self) -> int:
        """The target step of the final forecast."""
        return self.horizon - 1

    @property
    def demand_label(self) -> str:
        """The label column used to evaluate the final forecast."""
        return label(self.demand, self.final_step)

    @property
    def label_reach(self) -> int:
        """The maximum lookahead of a row's labels, in periods."""
        return self.horizon + self.lookback - 1

    @property
    def window_reach(self) -> int:
        """The maximum number of preceding periods used by a row's rolling medians."""
        return max(self.windows, default=1) - 1

    @property
    def label_columns(self) -> list[str]:
        """The label columns, one per measure and step."""
        return [
            label(measure, step) for measure in self.measures for step in self.steps
        ]

    @property
    def relative_columns(self) -> list[str]:
        """The columns holding each measure's ratio to its period median."""
        return [relative_col_name(measure) for measure in self.measures]

    @property
    def rolling_columns(self) -> list[str]:
        """The rolling median columns, one per measure and window."""
        return [
            rolling(measure, window)
            for measure in self.measures
            for window in self.windows
        ]

    @property
    def value_features(self) -> list[str]:
        """The nullable feature columns: all except month and year."""
        return [
            *self.measures,
            *self.relative_columns,
            *SEASONAL_COLS,
            *self.rolling_columns,
        ]

    @property
    def features(self) -> list[str]:
        """All candidate feature columns, in table order."""
        return [MONTH_COL, YEAR_COL, *self.value_features]

    @property
    def fixed_inputs(self) -> list[str]:
        """The features used by every base model, regardless of feature selection."""
        return [MONTH_COL, YEAR_COL, *self.measures]

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for missing keys, also in ``trees``."""
        kwargs = {
            name: tuple(v) if isinstance(v, list) else v for name, v in config.items()
        }
        trees = dict(DEFAULT_TREES)
        for family, overrides in kwargs.pop("trees", {}).items():
            defaults = asdict(trees[family]) if family in trees else {}
            trees[family] = TreeSettings(**defaults | overrides)
        return cls(**kwargs, trees=trees)
