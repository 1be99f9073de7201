"""Frozen settings for feature building and model training."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields


@dataclass(frozen=True)
class FeatureConfig:
    """Which features to build and how.

    Lags and rolling windows count rows of a series, not calendar months.
    """

    id_cols: tuple[str, ...] = ("agency", "sku")
    date_col: str = "date"
    target_col: str = "volume"
    horizons: tuple[int, ...] = (1, 2, 3, 4)
    target_transform: str = "log1p"
    lags: tuple[int, ...] = (1, 2, 3, 4, 6, 12)
    rolling_windows: tuple[int, ...] = (3, 6, 12)
    rolling_stats: tuple[str, ...] = ("mean", "std")
    use_calendar: bool = True
    use_intermittence: bool = True
    zeros_window: int = 3
    nonzero_window: int = 12
    tsls_cap: int = 24
    use_series_profile: bool = True
    use_price: bool = True
    price_col: str = "price_actual"
    price_roll_windows: tuple[int, ...] = (3,)
    use_discount: bool = True
    discount_col: str = "discount_in_percent"
    discount_roll_windows: tuple[int, ...] = (3,)
    discount_clip_min: float = 0.0
    discount_clip_max: float = 100.0
    # Columns that are never features even when present in the panel.
    non_feature_cols: tuple[str, ...] = ("row_idx", "loaded_at")

    def __post_init__(self):
        if self.target_transform not in ("log1p", "none"):
            raise ValueError(f"target_transform must be 'log1p' or 'none', got {self.target_transform!r}")
        if not self.horizons or min(self.horizons) < 1:
            raise ValueError("horizons must be positive integers")

    @property
    def max_horizon(self) -> int:
        return max(self.horizons)

    @property
    def label_cols(self) -> list[str]:
        return [f"y_h{h}" for h in self.horizons]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureConfig":
        raw = json.loads(text)
        names = {f.name: f for f in fields(cls)}
        kwargs = {}
        for k, v in raw.items():
            if k in names:
                kwargs[k] = tuple(v) if isinstance(v, list) else v
        return cls(**kwargs)


@dataclass(frozen=True)
class TrainConfig:
    """Split sizes and boosted-tree settings.

    The tree settings map a leaf-wise booster with 63 leaves onto trees that
    grow by levels: depth 6 gives at most 64 leaves.  Sixteen rounds at
    step 0.1 is where held-out error stops improving much on the feed.
    """

    val_size: int = 0
    test_size: int = 4
    max_iter: int = 16
    step_size: float = 0.1
    max_depth: int = 6
    max_bins: int = 64
    min_instances_per_node: int = 20
    subsampling_rate: float = 1.0
    feature_subset_strategy: str = "0.8"
    seed: int = 42
    checkpoint_interval: int = 10
    isolated_holdout: bool = False
