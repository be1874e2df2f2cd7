"""Column expressions for a loan application's label, income features and scorecard points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlab.columns import APPROVED, REJECTED
from loanlab.functions.numbers import finite_sql


def label() -> Column:
    """Encode approvals as 1 and rejections as 0, regardless of class frequency. Any other status is null."""
    return F.expr(
        f"CASE loan_status WHEN '{APPROVED}' THEN 1 WHEN '{REJECTED}' THEN 0 END"
    )


def is_labelled() -> Column:
    """Check whether the status is approved or rejected, in a form that supports Parquet predicate pushdown."""
    return F.expr(f"loan_status IN ('{APPROVED}', '{REJECTED}')")


def is_approved() -> Column:
    """Check whether the status is approved, using null-safe equality."""
    return F.expr(f"loan_status <=> '{APPROVED}'")


def combined_income() -> Column:
    """Return the sum of applicant and co-applicant income, or null if either is missing."""
    return income_features()["combined_income"]


def income_features(prefix: str = "") -> dict[str, Column]:
    """Build the ``combined_income`` and ``income_loan_ratio`` features.

    The ratio is combined income divided by loan amount, or 0 if the amount is missing or not positive.
    ``prefix`` is prepended to the input column names.
    """
    income = finite_sql(
        f"double({prefix}applicant_income) + {prefix}coapplicant_income"
    )
    amount = finite_sql(f"{prefix}loan_amount")
    return {
        "combined_income": F.expr(income),
        "income_loan_ratio": F.expr(f"if({amount} > 0, {income} / {amount}, 0)"),
    }


def scorecard() -> dict[str, Column]:
    """Build ``score`` and ``prediction`` for the fixed-weight scorecard, a baseline that needs no training.

    A good credit history adds 2 points and a semiurban property adds 0.5; every 250 borrowed subtracts 1.
    A score of at least 1 predicts approval.
    """
    credit_history = finite_sql("credit_history", 0)
    amount = finite_sql("loan_amount", 0)
    score = F.expr(
        f"round(2 * {credit_history} - {amount} / 250 + if(property_area = 'Semiurban', 0.5D, 0D), 6)"
    )
    return {"score": score, "prediction": (score >= 1).cast("int")}
