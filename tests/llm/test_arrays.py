"""Test that the array helpers give the same results as plain NumPy."""

import numpy as np
import pytest

from lendlake.llm.arrays import distinct_sorted


@pytest.mark.parametrize("size", [0, 1, 1_023, 1_024])
@pytest.mark.parametrize("bits", [1, 53, 54, 55, 64])
def test_distinct_sorted_with_and_without_index_bit_packing(size, bits):
    rng = np.random.default_rng(bits)
    values = rng.choice(rng.integers(0, 2**bits, 200, np.uint64), size)
    unique_values, inverse_indices = distinct_sorted(values)
    assert unique_values.tolist() == sorted(set(values.tolist()))
    assert unique_values[inverse_indices].tolist() == values.tolist()
