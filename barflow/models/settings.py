"""Classifier hyperparameters shared by per-symbol and pooled training."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the class-balanced random forest (``rf``) and unweighted gradient boosting (``gb``)."""

    forest_trees: int = 200
    forest_depth: int = 10
    boosting_trees: int = 200
    boosting_depth: int = 5
    learning_rate: float = 0.05
    min_leaf: int = 20
    seed: int = 42
    # Number of quantile bins per feature. Trees can split only at bin edges.
    max_bins: int = 32


DEFAULT_SETTINGS = ModelSettings()
