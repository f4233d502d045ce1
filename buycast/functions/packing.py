"""Compact binary encoding of fixed-length double arrays for shuffling, sorting and caching.

Most features are small counts, which take one byte each. Any other value is marked with an escape
byte and appended at full precision, so nothing is rounded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NON_NULL_DOUBLE_ARRAY = ArrayType(DoubleType(), containsNull=False)

_ESCAPE = 255
_WORD_BYTES = 8


def is_packed(df: DataFrame, columns: Iterable[str]) -> bool:
    """Check whether all the given columns are binary rather than arrays."""
    dtypes = dict(df.dtypes)
    return all(dtypes.get(name) == "binary" for name in columns)


def pack_columns(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Encode array columns as binary. `widths` maps each column name to its array length."""
    if is_packed(df, widths):
        return df

    def pack_column(name: str, width: int) -> Column:
        def pack_arrays(arrays: pa.Array) -> pa.Array:
            values = arrays.flatten().to_numpy(zero_copy_only=False)
            return pack(values.reshape(len(arrays), width))

        return F.arrow_udf(pack_arrays, "binary")(name)

    return df.withColumns(
        {name: pack_column(name, width) for name, width in widths.items()}
    )


def unpack_columns(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Decode binary columns produced by `pack_columns` back into arrays of doubles."""

    def unpack_column(name: str, width: int) -> Column:
        def unpack_arrays(strings: pa.Array) -> pa.Array:
            offsets = np.arange(len(strings) + 1, dtype=np.int32) * width
            return pa.ListArray.from_arrays(offsets, unpack(strings, width).ravel())

        return F.arrow_udf(unpack_arrays, NON_NULL_DOUBLE_ARRAY)(name)

    return df.withColumns(
        {name: unpack_column(name, width) for name, width in widths.items()}
    )


def pack(values: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as a byte string."""
    row_count, width = values.shape
    with np.errstate(invalid="ignore"):
        byte_values = values.astype(np.uint8)
    is_escaped = (byte_values != values) | (byte_values == _ESCAPE)
    codes = np.zeros((row_count, _code_word_count(width) * _WORD_BYTES), np.uint8)
    codes[:, :width] = np.where(is_escaped, _ESCAPE, byte_values)
    word_offsets = np.append(
        0, np.cumsum(_code_word_count(width) + is_escaped.sum(axis=1))
    )
    words = np.empty(word_offsets[-1], np.uint64)
    is_code = _code_word_mask(word_offsets, width)
    words[is_code] = codes.view(np.uint64).ravel()
    words[~is_code] = values[is_escaped].astype(np.float64).view(np.uint64)
    buffers = [None, pa.py_buffer(word_offsets * _WORD_BYTES), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.large_binary(), row_count, buffers).cast(
        pa.binary()
    )


def unpack(strings: pa.Array, width: int) -> np.ndarray:
    """Decode byte strings produced by `pack` back into the original matrix."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    word_offsets = (offsets - offsets[0]) // _WORD_BYTES
    words = np.frombuffer(data, np.uint64, word_offsets[-1], offsets[0])
    is_code = _code_word_mask(word_offsets, width)
    codes = (
        words[is_code]
        .view(np.uint8)
        .reshape(len(strings), _code_word_count(width) * _WORD_BYTES)
    )
    values = codes[:, :width].astype(np.float64)
    values[codes[:, :width] == _ESCAPE] = words[~is_code].view(np.float64)
    return values


def _code_word_count(width: int) -> int:
    return -(-width // _WORD_BYTES)


def _code_word_mask(word_offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the 64-bit words that hold one-byte codes rather than escaped values."""
    is_code = np.zeros(word_offsets[-1], bool)
    is_code[word_offsets[:-1, None] + np.arange(_code_word_count(width))] = True
    return is_code
