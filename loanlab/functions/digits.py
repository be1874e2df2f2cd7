"""Bit-packing of small integer columns into one value that is cheaper to group, shuffle and transfer to Python.

``cardinalities`` maps each column name to its cardinality, least significant field first. Each column holds integers
in ``[0, cardinality)`` and uses the minimum number of bits for that range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_BITS, _DOUBLE_BITS = 63, 53


def fits_in_bigint(cardinalities: Mapping[str, int]) -> bool:
    """Check whether all bit fields fit in a single ``bigint``."""
    return _total_bits(*cardinalities.values()) <= _BIGINT_BITS


def pack_bits(cardinalities: Mapping[str, int]) -> Column:
    """Pack the columns into a single ``bigint``."""
    return F.expr(
        " | ".join(
            f"shiftleft(bigint(`{name}`), {shift})"
            for name, shift, _ in _iter_bit_fields(cardinalities)
        )
    )


def unpack_bits(
    packed_column: str, cardinalities: Mapping[str, int], dtypes: Mapping[str, str]
) -> list[Column]:
    """Unpack the output of :func:`pack_bits`, casting each column to its type in ``dtypes``."""
    return [
        F.expr(
            f"CAST(shiftright(`{packed_column}`, {shift}) & {mask}L AS {dtypes[name]}) AS `{name}`"
        )
        for name, shift, mask in _iter_bit_fields(cardinalities)
    ]


def pack_bit_groups(cardinalities: Mapping[str, int]) -> list[Column]:
    """Pack any number of columns into as many integers as needed to keep each exactly representable as a double."""
    return [pack_bits(group) for group in _group_by_bit_width(cardinalities)]


def unpack_bit_groups(
    packed_arrays: Iterable[np.ndarray], cardinalities: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Unpack a batch of :func:`pack_bit_groups` output, using the smallest dtype that fits every cardinality."""
    dtype = np.min_scalar_type(max(cardinalities.values(), default=0))
    columns = {}
    for packed, group in zip(
        packed_arrays, _group_by_bit_width(cardinalities), strict=True
    ):
        packed_ints = packed.astype(np.int64)
        columns |= {
            name: (packed_ints >> shift & mask).astype(dtype)
            for name, shift, mask in _iter_bit_fields(group)
        }
    return columns


def _total_bits(*cardinalities: int) -> int:
    return sum((cardinality - 1).bit_length() for cardinality in cardinalities)


def _iter_bit_fields(
    cardinalities: Mapping[str, int],
) -> Iterator[tuple[str, int, int]]:
    """Yield each column's name, bit offset and mask."""
    shift = 0
    for name, cardinality in cardinalities.items():
        yield name, shift, 2 ** _total_bits(cardinality) - 1
        shift += _total_bits(cardinality)


def _group_by_bit_width(cardinalities: Mapping[str, int]) -> list[dict[str, int]]:
    groups: list[dict[str, int]] = []
    for name, cardinality in cardinalities.items():
        if not groups or _total_bits(*groups[-1].values(), cardinality) > _DOUBLE_BITS:
            groups.append({})
        groups[-1][name] = cardinality
    return groups
