"""Column expressions that extract identifiers from text: seeds in known formats and candidates in any other format.

The patterns use possessive quantifiers and match only from the start of a character run. This prevents quadratic
backtracking and stack overflows on arbitrarily long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlab.llm.expressions import let, prefix_scan

# Every seed and candidate contains one of these characters; quoted or assigned values might not.
IDENTIFIER_HINT_PATTERN = "[0-9@_]"
CONTEXT_CHARS = 64


class IdentifierFormat(NamedTuple):
    """A regex ``pattern`` and a ``valid`` predicate that filters its leftmost non-overlapping matches."""

    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.ifnull(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(13, 19), luhn_sum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


SEED_FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": IdentifierFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    "card": IdentifierFormat(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": IdentifierFormat(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# At least six characters, including a hint character: alphanumerics joined by punctuation, or space-separated digits.
CANDIDATE_FORMAT = IdentifierFormat(
    rf"(?<![\p{{L}}\p{{N}}./-])(?=[+(]?[\p{{L}}./-]*+{IDENTIFIER_HINT_PATTERN})(?:[+@]|\((?=[0-9]{{2,4}}\)))?"
    r"[\p{L}\p{N}]++(?:(?:[._@+/-]|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))[\p{L}\p{N}]++)*+",
    lambda value: F.length(value) >= 6,
)

_OPENING_QUOTE = "[\"'`“‘]"
_ASSIGN = r"[=:](?<![=:]{2})[=:]*+>?+\h*+"
_QUOTED = "|".join(
    rf"(?<={left})(?:[^{left}{right}\\\n]++|\\.|(?<=\p{{L}})['’](?=\p{{L}}))++(?={right})"
    for left, right in ('""', "''", "``", "“”", "‘’")
)
_VALUE_BOUNDARY_CHAR = r"""[^\s=:.,;"'`“”‘’)\]}]"""
_TRAILING_CONTEXT = rf"((?s:.{{0,{CONTEXT_CHARS}}}))"

# The capture groups are the opening delimiter, the value and the trailing context. The first pattern consumes an
# unquoted value up to whitespace. The second uses a lookahead, so it also finds nested values, e.g. in a URL or quote.
_LITERAL_VALUE_PATTERNS = (
    rf"({_ASSIGN})([.,;]*+{_VALUE_BOUNDARY_CHAR}(?:\S*{_VALUE_BOUNDARY_CHAR})?+=*+)(?={_TRAILING_CONTEXT})",
    rf"({_ASSIGN}|{_OPENING_QUOTE}(?<![\p{{L}}\p{{N}}\\].))"
    rf"""(?=({_QUOTED}|(?<!{_OPENING_QUOTE}){_VALUE_BOUNDARY_CHAR}(?:[^\s=:&,;"']*(?!&){_VALUE_BOUNDARY_CHAR})?+){_TRAILING_CONTEXT})""",
)


def extract_literal_values(text: Column) -> Column:
    """Return an array with the ``start``, ``end`` and ``before``/``after`` context of each quoted or assigned value."""

    def extract_matches(pattern: str) -> Column:
        def build_structs(parts: Column) -> Column:
            gaps, matches, delimiters, values, trailing_contexts = (
                parts[idx] for idx in range(5)
            )

            def to_struct(match_end: Column, i: Column) -> Column:
                start = match_end - F.length(matches[i]) + F.length(delimiters[i])
                preceding = [
                    F.get(part, i - lag) for lag in (2, 1) for part in (gaps, matches)
                ]
                return F.struct(
                    start.alias("start"),
                    (start + F.length(values[i])).alias("end"),
                    F.right(
                        F.concat_ws("", *preceding, gaps[i]), F.lit(CONTEXT_CHARS)
                    ).alias("before"),
                    trailing_contexts[i].alias("after"),
                )

            return F.transform(
                prefix_scan(
                    F.transform(matches, lambda m, i: F.length(gaps[i]) + F.length(m))
                ),
                to_struct,
            )

        parts = F.array(
            F.split(text, pattern),
            *(F.regexp_extract_all(text, F.lit(pattern), n) for n in range(4)),
        )
        return F.when(text.rlike(pattern), let(parts, build_structs)).otherwise(
            F.array()
        )

    return F.concat(*map(extract_matches, _LITERAL_VALUE_PATTERNS))


def extract_mentions(text: Column, fmt: IdentifierFormat, kind: str | None) -> Column:
    """Return an array with each valid match's ``kind``, ``start``, ``end``, ``value`` and ``before``/``after`` context.

    Offsets are in code points, computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_structs(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.lit(kind).cast("string").alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def get_valid_mentions(values: Column) -> Column:
        mentions = let(
            F.split(text, fmt.pattern), lambda gaps: build_structs(values, gaps)
        )
        return F.when(
            F.size(values) > 0, F.filter(mentions, lambda m: fmt.valid(m["value"]))
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(fmt.pattern), 0), get_valid_mentions)
