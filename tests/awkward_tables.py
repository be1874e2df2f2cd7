"""Small edge-case tables with missing values, ties, duplicates and skewed keys.

All data, including the malformed CSV, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import append_parquet_file

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
STATUSES = ["Y"] * 5 + ["N"] * 7 + [None, "y", "N ", ""]
SKEWED_LOAN_ID = 7

HEADER = "Loan_ID,Gender,ApplicantIncome,LoanAmount,Loan_Status"
EXPORTS = {
    1: [
        HEADER,
        "A1,Male,5000,128,Y",
        "A1,Male,5000,128,Y",
        "",
        " ",
        "A2,Female, 12.5 ,1e2,N",
        "A3,Male,5k,+.5,y",
        "A4,Male,NaN,Infinity,Y",
        "A5,Male,1e999,0x10,Y",
        "A6,Male,1d,5.,N",
        "A7,Male,\t7,٣,N",
        "A8,Male",
        "A9,Male,1,2,Y,surplus",
        'A10,"Ma,le","3","",""""',
        'A11,"unclosed,1,2,Y',
        'A12,st"ray",1,2,Y',
        'A13,"closed"early,1,2,Y',
        ",,,,",
        "\ufeffA14,Male,1,2,Y",
        'A15,"' + 'long, ""quoted"" remark ' * 2000 + '",1,2,Y',
        *(f"B{i},Male,{i},{i % 7},{'YN'[i % 2]}" for i in range(60)),
    ],
    2: [
        '\ufeff"Loan_Status","LoanAmount","Re""mark","ApplicantIncome","Loan_Status"',
        'N,9,"x,y",2147483648,Y',
    ],
    3: [HEADER.lower(), "C1,Male,1,2,Y"],
    4: [HEADER.replace(",", ";"), "C2;Male;1;2;Y"],
    5: [HEADER],
    6: ["", "C3,Male,1,2,Y"],
    7: [HEADER + ',"broken', "C4,Male,1,2,Y"],
    8: [None, HEADER, "C5,Male,1,2,Y"],
    9: ["\ufeff"],
    10: [
        "a,b,c,d,e,,f",
        "-2147483648,-2147483649,9223372036854775808, 1,+007,,1.0",
        "2147483647,1,1,1,1,,1,extra",
    ],
}


def make_export_lines(file_id: int) -> list[dict]:
    numbered_lines = enumerate(EXPORTS[file_id], 1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
        if text is not None
    ]


def make_random_form(rng: random.Random) -> dict:
    incomes = [
        *MISSING_VALUES,
        0.0,
        -90000.0,
        250000.0,
        *(rng.randrange(40) * 125.25 for _ in range(30)),
    ]
    return {
        "gender": rng.choice(["Male", "Female", "male", "", None, None, None]),
        "married": None,
        "dependents": rng.choice(["0", "1", "3+", "3", None]),
        "education": "Graduate",
        "self_employed": rng.choice(["No", "No", "Yes", "it's {0}\\", None]),
        "applicant_income": rng.choice(incomes),
        "coapplicant_income": rng.choice([*MISSING_VALUES, *[0.0] * 12, 800.0, 1500.5]),
        "loan_amount": rng.choice(
            [*MISSING_VALUES, 0.0, -1.0, 125.0, 250.0, 375.0, 90.0, 141.0]
        ),
        "loan_amount_term": rng.choice([None, 360.0]),
        "credit_history": rng.choice([*MISSING_VALUES, 0.0, -0.0, 1.0, 1.0, 1.0, 1.0]),
        "property_area": rng.choice(["Urban", "Semiurban", "Rural", "Urban ", None]),
    }


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(5)

    def random_timestamp() -> datetime:
        return datetime(2025, 3, 28, 23, 30) + timedelta(hours=12 * rng.randrange(6))

    def write_shuffled_parts(table: str, rows: list[dict]) -> None:
        rng.shuffle(rows)
        for part in range(3):
            append_parquet_file(data_dir, table, rows[part::3])

    loan_ids = [*range(-20, 180), 2**63 - 1, -(2**63), 2147483647]
    applications = [
        {
            "loan_id": loan_id,
            "row_no": 0,
            "branch_id": rng.choice([1, 1, 1, 2, 3, None]),
        }
        | {"loan_status": rng.choice(STATUSES)}
        | make_random_form(rng)
        for loan_id in loan_ids
    ]
    # The two areas tie on frequency, and their order by code point is the reverse of their order in UTF-16.
    applications += [
        {
            "loan_id": 500,
            "branch_id": 4,
            "property_area": "\U0001f3e0",
            "credit_history": 0.5,
            "loan_status": "Lost",
        },
        {
            "loan_id": 501,
            "property_area": "Ｕ",
            "applicant_income": 1,
            "coapplicant_income": 2,
            "loan_status": "?",
        },
    ]
    skewed_application = applications[loan_ids.index(SKEWED_LOAN_ID)]
    skewed_application["loan_status"] = "N"
    write_shuffled_parts(
        "loan_applications",
        applications + applications[:15] + [skewed_application] * 100,
    )

    feed = [
        {
            "event_id": event_id,
            "loan_id": rng.choice(
                [SKEWED_LOAN_ID, rng.randrange(160, 220), rng.randrange(160, 220)]
            ),
        }
        | {
            "branch_id": rng.choice([1, None]),
            "submitted_at": rng.choice(
                [None, random_timestamp(), random_timestamp(), random_timestamp()]
            ),
        }
        | {"received_at": random_timestamp()}
        | make_random_form(rng)
        | rng.choice(
            [
                {},
                {},
                {},
                {"property_area": "Island"},
                {"married": "Yes", "dependents": ""},
            ]
        )
        for event_id in range(150)
    ]
    write_shuffled_parts("application_feed", feed + feed[:20] + [feed[30]] * 80)

    decisions = [
        {"decision_id": decision_id}
        | {
            "loan_id": rng.choice(
                [SKEWED_LOAN_ID, rng.randrange(160, 230), rng.randrange(160, 230)]
            )
        }
        | {
            "decided_at": rng.choice([None, random_timestamp(), random_timestamp()]),
            "loan_status": rng.choice(STATUSES),
        }
        for decision_id in range(150)
    ]
    write_shuffled_parts("loan_decisions", decisions + decisions[:20])

    score_generators = {
        1: lambda: rng.choice([*MISSING_VALUES, *(rng.random() for _ in range(20))]),
        2: lambda: rng.choice([-2.0, -0.0, 0.0, 1.5]),
        3: lambda: 0.5,
        99: rng.random,
    }
    scores = [
        {
            "loan_id": rng.choice(
                [SKEWED_LOAN_ID, rng.choice(loan_ids), rng.randrange(250)]
            )
        }
        | {"scorer_id": scorer_id, "score": generate_score()}
        for scorer_id, generate_score in score_generators.items()
        for _ in range(200)
    ]
    write_shuffled_parts(
        "external_scores",
        scores
        + scores[:30]
        + [{"loan_id": SKEWED_LOAN_ID, "scorer_id": 4, "score": 700.0}],
    )
    cutoffs = {1: 0.5, 2: 0.0, 3: 0.5, 4: 600.0, 5: 0.5}
    append_parquet_file(
        data_dir,
        "scorers",
        [
            {"scorer_id": i, "scorer_name": f"s{i}", "cutoff": cutoff}
            for i, cutoff in cutoffs.items()
        ],
    )

    for file_id in EXPORTS:
        append_parquet_file(
            data_dir, "loan_csv_lines", reversed(make_export_lines(file_id))
        )
    return str(data_dir)
