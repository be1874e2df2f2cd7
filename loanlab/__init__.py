"""Loan-approval analytics on Spark: from CSV exports to compared, explained and served classifiers."""

from loanlab.settings import Settings

__all__ = ["Settings"]
