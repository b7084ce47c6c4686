"""Model hyperparameters, with the production values as defaults."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 553
MIN_STARS = 1.0
MAX_STARS = 5.0


@dataclass(frozen=True)
class EmbeddingSettings:
    """Vocabulary frequency thresholds and the number of components per indicator block."""

    min_city_count: int = 100
    min_category_count: int = 200
    components: int = 10


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees with squared-error loss."""

    max_depth: int = 5
    min_leaf_rows: int = 5
    row_sample: float = 1.0
    column_sample: float = 1.0
    learning_rate: float = 0.1
    trees: int = 500
    max_bins: int = 256
    seed: int = SEED


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for matrix factorisation with bias terms.

    Training stops after ``passes`` iterations, or once it detects a relative loss improvement of
    at most ``tolerance``. ``relaxation`` scales each step towards the least-squares solution: any
    value between 0 and 2 reduces the loss, and values above 1 (over-relaxation) speed up
    convergence.
    """

    penalty: float = 0.1
    n_factors: int = 2
    passes: int = 50
    tolerance: float = 1e-4
    relaxation: float = 1.5
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError(
                "penalty must be positive, or ids with few ratings have no solution"
            )
        if self.n_factors < 0 or self.passes < 1:
            raise ValueError("n_factors must be at least 0 and passes at least 1")
        if not 0 < self.relaxation < 2:
            raise ValueError("relaxation must lie strictly between 0 and 2")


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for an ensemble with one member per fold.

    ``blend_weight`` is the weight of the factor models in the blended prediction.
    """

    members: int = 10
    blend_weight: float = 0.2
    seed: int = SEED
    embedding: EmbeddingSettings = EmbeddingSettings()
    tree: TreeSettings = TreeSettings()
    factor: FactorSettings = FactorSettings()

    def __post_init__(self) -> None:
        if self.members < 2:
            raise ValueError(
                "an ensemble needs at least two members, since each omits one fold"
            )
        if not 0 <= self.blend_weight <= 1:
            raise ValueError("blend_weight must lie between 0 and 1")

    @classmethod
    def from_dict(cls, values: dict) -> EnsembleSettings:
        """Build settings from ``dataclasses.asdict`` output, using defaults for missing keys."""
        sections = {
            "embedding": EmbeddingSettings,
            "tree": TreeSettings,
            "factor": FactorSettings,
        }
        nested = {
            name: section(**values.get(name, {})) for name, section in sections.items()
        }
        return cls(**{**values, **nested})
