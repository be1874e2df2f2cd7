"""Column names and CSV headers for the loan application form's fields."""

# Maps each CSV export header to its target column.
HEADER_TO_COLUMN = {
    "Loan_ID": "loan_ref",
    "Gender": "gender",
    "Married": "married",
    "Dependents": "dependents",
    "Education": "education",
    "Self_Employed": "self_employed",
    "ApplicantIncome": "applicant_income",
    "CoapplicantIncome": "coapplicant_income",
    "LoanAmount": "loan_amount",
    "Loan_Amount_Term": "loan_amount_term",
    "Credit_History": "credit_history",
    "Property_Area": "property_area",
    "Loan_Status": "loan_status",
}

CATEGORICAL_COLUMNS = (
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    "property_area",
)
NUMERIC_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
    "credit_history",
)
FORM_COLUMNS = tuple(
    name
    for name in HEADER_TO_COLUMN.values()
    if name in CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
)

# Maps each derived feature to its source columns.
DERIVED_FROM = {
    "combined_income": ("applicant_income", "coapplicant_income"),
    "income_loan_ratio": ("applicant_income", "coapplicant_income", "loan_amount"),
}

# The two statuses that count as a decision. Any other value leaves a row unlabelled.
APPROVED = "Y"
REJECTED = "N"
