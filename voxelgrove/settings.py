"""Patch dimensions and ensemble configuration."""

from __future__ import annotations

from dataclasses import dataclass

BACKGROUND = 0.0
FOREGROUND = 1.0

# Intensities are 8-bit. Values at or below the dark threshold are noise and are treated as 0.
FULL_SCALE = 255.0
DARK_THRESHOLD = 20.0

# Fraction of background records retained when rebalancing classes.
BACKGROUND_FRACTION = 0.125

# One weight per model, normalized to sum to 1 when records are split.
SPLIT_WEIGHTS = (0.33, 0.33, 0.33)
SEED = 11

# Spark ML keeps the trees on the driver during training. A deep tree gains about one node per hundred records
# and always has fewer than twice as many nodes as records.
MAX_TRAINING_RECORDS = 1_000_000

# Model names are also used as directory names and define the row order of every report.
FOREST = "RF1"
BOOSTED = ("BT1", "BT2")
MODELS = (FOREST, *BOOSTED)
VOTE = "VOTE"
REPORTED_MODELS = (*MODELS, VOTE)
UNANIMOUS_VOTE_COUNT = len(MODELS)


def get_prediction_column(model: str) -> str:
    """Return the prediction column name for a model or the ensemble vote."""
    return model.lower()


def score_column_of(model: str) -> str:
    """Return the column name for the score underlying a model's prediction."""
    return f"{get_prediction_column(model)}_score"


@dataclass(frozen=True)
class PatchShape:
    """A voxel's neighbourhood: `depth` square slices, flattened by slice, then row, then column."""

    depth: int = 3
    width: int = 21

    def __post_init__(self) -> None:
        if self.depth < 1 or self.width < 1:
            raise ValueError(f"a patch needs a positive depth and width, got {self}")

    @property
    def size(self) -> int:
        return self.depth * self.width**2

    @property
    def reach(self) -> tuple[int, int, int]:
        """The patch radius in slices, rows and columns."""
        if self.depth % 2 == 0 or self.width % 2 == 0:
            raise ValueError(
                f"only a patch of odd depth and width has a centre, got {self}"
            )
        return self.depth // 2, self.width // 2, self.width // 2


STANDARD_PATCH = PatchShape()


@dataclass(frozen=True)
class ForestSettings:
    """Deep random forest hyperparameters. Increase `min_leaf_records` to limit model size on very large datasets."""

    n_trees: int = 100
    max_depth: int = 30
    max_bins: int = 32
    impurity: str = "entropy"
    seed: int = 123917
    min_leaf_records: int = 1
    histogram_memory_mb: int = 256


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for shallow gradient-boosted trees with log loss."""

    n_trees: int = 100
    max_depth: int = 2
    max_bins: int = 32
    learning_rate: float = 0.1
    seed: int = SEED


@dataclass(frozen=True)
class EnsembleSettings:
    """Settings for a random forest and two boosted models, each trained on its own split of the records.

    `background_fraction` downsamples the background class in BT2's split only. `augment` adds the seven other
    orientations of every foreground record to its split.

    Each model is trained on at most `max_records` records, sampled across its entire split by key hash. An empty
    split is an error unless `allow_empty` is set, in which case the model always predicts background.
    """

    rf1: ForestSettings = ForestSettings()
    bt1: BoostingSettings = BoostingSettings()
    bt2: BoostingSettings = BoostingSettings(n_trees=50)
    split_weights: tuple[float, float, float] = SPLIT_WEIGHTS
    seed: int = SEED
    background_fraction: float = 1.0
    augment: bool = False
    shape: PatchShape = STANDARD_PATCH
    max_records: int = MAX_TRAINING_RECORDS
    allow_empty: bool = False

    def of(self, model: str) -> ForestSettings | BoostingSettings:
        """Return the settings for the named model."""
        return getattr(self, get_prediction_column(model))


STANDARD_ENSEMBLE = EnsembleSettings()
