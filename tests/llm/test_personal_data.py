"""Test PII seed detection against Python regexes, and discovery of new identifiers from injected context patterns.

All addresses, numbers and credentials in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loanlab.llm.personal_data import find_personal_data, mask_personal_data
from loanlab.llm.queries import personal_data_spans
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def build_reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
    ]
    serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_seed_spans_match_python_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "10.0.0.1",
        "255",
        "256",
        "0007",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        *"@._+-  (a1😀\n",
    ]
    rows = [
        *enumerate(
            "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
        ),
        *make_edge_case_rows(),
    ]
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = personal_data_spans(spark, str(tmp_path)).drop("spans").collect()
    assert_same_rows(actual, [build_reference_report(*row) for row in rows])


@pytest.mark.usefixtures("as_if_huge")
def test_bootstraps_new_identifiers_and_patterns_from_seeds(spark):
    seed_lines = [f"ring me on +1 555 010 01{n:02d}" for n in range(8)]
    known_context_lines = [f"ring me on (555) 010-02{n:02d}" for n in range(5)]
    new_context_lines = [f"my extension (555) 010-02{n:02d}" for n in range(5)]
    expected_kinds = {"my extension X-7731": "phone", 'password="hunter2x"': "secret"}
    expected_kinds |= dict.fromkeys(known_context_lines + new_context_lines, "phone")
    # No pattern is learned here: "the" mostly precedes non-seeds, "order" no seeds, and "ticket" one duplicated seed.
    common_word_lines = [
        *(f"the 10.0.0.{n}" for n in range(8)),
        *["the end"] * 200,
        "the B-52-bomber",
    ]
    negative_cases = [
        *common_word_lines,
        *(f"order A-100{n}" for n in range(8)),
        *["ticket a@b.example"] * 30,
        "ticket T-12345",
    ]
    lines = [*seed_lines, *expected_kinds, *negative_cases]
    docs_df = documents(
        spark,
        (
            (n, f"{generate_text(n, 5)} {line} {generate_text(-n - 1, 5)}")
            for n, line in enumerate(lines)
        ),
    )

    rows = find_personal_data(docs_df).collect()
    discovered = {
        lines[row.doc_id]: (span, row.text)
        for row in rows
        for span in row.spans
        if not span.is_seed
    }
    assert {line: span.kind for line, (span, _) in discovered.items()} == expected_kinds
    values = {text[span.start : span.end] for span, text in discovered.values()}
    assert values == {"X-7731", "hunter2x", *(f"(555) 010-02{n:02d}" for n in range(5))}


def test_masking_preserves_non_pii_text_and_other_columns(spark):
    cases = {
        "😀 a@b.example, 10.0.0.1": "😀 [EMAIL], [IP]",
        "10.0.0.1@mail.example and +4222222222222.": "[IP] and [PHONE].",
        "x 10.0.0.1 " * 20_000: "x [IP] " * 20_000,
    }
    pathological_texts = [
        "1" * 200_000,
        "a" * 200_000 + " @",
        "1 " * 100_000,
        "a." * 100_000 + "1",
    ]
    unchanged = [*make_edge_case_rows(), *enumerate(pathological_texts, 10)]
    docs_df = documents(
        spark,
        [*enumerate(cases), (None, "a@b.c"), (None, "a@b.c"), *unchanged],
        clashing=True,
    )
    expected = [
        *enumerate(cases.values()),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
        *unchanged,
    ]
    assert_same_rows(
        mask_personal_data(docs_df).collect(),
        documents(spark, expected, clashing=True).collect(),
    )


def test_masks_any_quoted_or_assigned_value_after_trusted_pattern(spark):
    # The credentials and numbers are synthetic.
    cases = {
        'password = "correcthorse"': 'password = "[SECRET]"',
        '😀 {"api_key": "two \\" words", "name": "x"}': '😀 {"api_key": "[SECRET]", "name": "x"}',
        "Note: password: ab:cd, then": "Note: password: [SECRET], then",
        "it's token 'x' or token “y z”": "it's token '[SECRET]' or token “[SECRET]”",
        '"http://a.example/?token=abc&page=two"': '"http://a.example/?token=[SECRET]&page=two"',
        "ring me on: FLOWERS.": "ring me on: [PHONE].",
        **{f"ring me on +1 555 010 01{n:02d}": "ring me on [PHONE]" for n in range(8)},
    }
    unchanged = [
        'the password is long, colour = "red"',
        'token = ""',
        *(fragment * 30_000 for fragment in ("a=", ":.", ' \\"')),
    ]
    cases |= {text: text for text in unchanged}
    masked_df = mask_personal_data(documents(spark, enumerate(cases)))
    assert_same_rows(masked_df.collect(), list(enumerate(cases.values())))


def test_fully_masks_secret_containing_seed_match(spark):
    # The token is synthetic; its digits also match as a card number.
    secret = "abcdef4111111111111111fedcba"
    docs_df = documents(
        spark,
        [
            (1, f"token {secret} end"),
            (2, f"again {secret}"),
            (3, "token 4111111111111111"),
        ],
    )
    expected = [(1, "token [SECRET] end"), (2, "again [SECRET]"), (3, "token [CARD]")]
    assert_same_rows(mask_personal_data(docs_df).collect(), expected)


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
