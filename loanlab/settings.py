"""User-configurable job settings."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from loanlab.columns import CATEGORICAL_COLUMNS

MODEL_NAMES = (
    "logistic_regression",
    "decision_tree",
    "random_forest",
    "linear_svm",
    "boosted_trees",
)

# Identifiers carry no information about the applicant, and loan_status would leak the label.
NON_FEATURE_COLUMNS = frozenset(
    {"loan_id", "loan_ref", "row_no", "branch_id", "file_id", "line_no", "loan_status"}
)


def _setting_field(default: Any, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Column, split, hyperparameter and streaming settings. Each field is also a command-line option."""

    required_headers: tuple[str, ...] = _setting_field(
        ("LoanAmount", "Loan_Status", "ApplicantIncome"),
        "headers without which a CSV export is refused",
    )
    dropped_columns: tuple[str, ...] = _setting_field(
        ("loan_id", "row_no"), "columns that cleaning removes"
    )
    mean_filled: tuple[str, ...] = _setting_field(
        ("loan_amount", "loan_amount_term", "credit_history"),
        "columns that cleaning fills with their mean",
    )
    mode_filled: tuple[str, ...] = _setting_field(
        ("gender", "married", "dependents", "self_employed"),
        "columns that are filled with their commonest value",
    )
    number_features: tuple[str, ...] = _setting_field(
        (
            "loan_amount",
            "loan_amount_term",
            "credit_history",
            "combined_income",
            "income_loan_ratio",
        ),
        "numbers that the models see",
    )
    category_features: tuple[str, ...] = _setting_field(
        CATEGORICAL_COLUMNS, "categories that the models see"
    )

    train_ratio: float = _setting_field(
        0.8, "share of the applications on the training side"
    )
    seed: int = _setting_field(
        42,
        "seed of the split of CSV lines, the tree models, the bootstrap and the shuffles",
    )
    folds: int = _setting_field(3, "folds of a cross-validation")

    models: tuple[str, ...] = _setting_field(
        MODEL_NAMES, "classifiers to fit; on a tie the earlier one is best"
    )
    logistic_iterations: int = _setting_field(
        100, "most iterations of the logistic regression"
    )
    svm_iterations: int = _setting_field(
        100, "most iterations of the support vector machine"
    )
    tolerance: float = _setting_field(
        1e-6, "relative gain in loss below which the two linear models stop iterating"
    )
    forest_trees: int = _setting_field(100, "trees in the random forest")
    boosting_rounds: int = _setting_field(20, "trees that boosting adds")
    boosting_step: float = _setting_field(
        0.1, "weight of each boosted tree after the first"
    )
    tree_depth: int = _setting_field(5, "greatest depth of any tree")
    tree_bins: int = _setting_field(32, "bins into which a number is cut for the trees")
    grid_rounds: tuple[int, ...] = _setting_field(
        (10, 20), "boosting rounds that the grid search tries"
    )
    grid_depths: tuple[int, ...] = _setting_field(
        (3, 5), "tree depths that the grid search tries"
    )
    saved_models: str | None = _setting_field(
        None, "output folder of save_trained_models, to use instead of fitting anew"
    )

    top_features: int = _setting_field(15, "slots per model in the importance ranking")
    top_reasons: int = _setting_field(3, "reasons given for a predicted rejection")

    files_per_batch: int | None = _setting_field(
        None, "most new files that a stream reads at once; all if not given"
    )
    trigger_interval: str | None = _setting_field(
        None,
        "such as '30 seconds', to keep a stream running instead of stopping once it has caught up",
    )

    def __post_init__(self) -> None:
        if not 0 < self.train_ratio < 1:
            raise ValueError(
                f"train_ratio must lie between 0 and 1, not {self.train_ratio}"
            )
        if self.folds < 2:
            raise ValueError(f"folds must be at least 2, not {self.folds}")
        if not self.models or not set(self.models) <= set(MODEL_NAMES):
            raise ValueError(
                f"models must be some of {', '.join(MODEL_NAMES)}, not {self.models}"
            )
        if not self.grid_rounds or not self.grid_depths:
            raise ValueError("grid_rounds and grid_depths each need a value")
        if not self.number_features and not self.category_features:
            raise ValueError("the models need at least one feature")
        if invalid_features := NON_FEATURE_COLUMNS.intersection(
            [*self.number_features, *self.category_features]
        ):
            raise ValueError(
                f"these columns cannot be model inputs: {', '.join(sorted(invalid_features))}"
            )

    @classmethod
    def from_json(cls, path: str | Path) -> Settings:
        """Load settings from a JSON object in a local file, using defaults for omitted keys."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := set(overrides) - {setting.name for setting in fields(cls)}:
            raise ValueError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in overrides.items()
            }
        )


DEFAULTS = Settings()
