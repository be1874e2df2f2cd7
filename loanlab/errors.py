"""Errors that the user can fix by changing the input or the settings."""

from __future__ import annotations

from collections.abc import Sequence


class LoanlabError(Exception):
    """Base class for all loanlab-specific errors."""


class MissingColumnsError(LoanlabError, ValueError):
    """An input is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"the input lacks these columns: {', '.join(missing)}")
        self.missing = list(missing)


class NoInputError(LoanlabError, ValueError):
    """The exports contain no loadable applications."""


class EncodingError(LoanlabError, ValueError):
    """A column's values cannot be encoded as features."""


class TrainingError(LoanlabError, RuntimeError):
    """A required model could not be fitted."""


class MixedModelsError(LoanlabError, ValueError):
    """Saved models that are used together were fitted on different rows or features."""


class MissingResultError(LoanlabError, FileNotFoundError):
    """The requested table or model has not been written by any job yet."""


class StaleVersionError(LoanlabError, RuntimeError):
    """A stream is behind its output table, e.g. because its checkpoint was deleted but the table was not."""
