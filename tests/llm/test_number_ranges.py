"""Numbers that do not fit their place raise an error instead of meaning something else."""

import numpy as np
import pytest

from ledgermatch.llm import records, shared


def test_place_numbers_are_unique_or_refused():
    assert shared.place_numbers(np.array([1, -1]), np.array([2, 0])).tolist() == [(1 << 24) + 2, -(1 << 24)]
    assert len(shared.place_numbers(np.zeros(0, np.int64), np.zeros(0, np.int64))) == 0
    for document, place in ((0, 1 << 24), (1 << 39, 0), (-(1 << 39) - 1, 0)):
        with pytest.raises(ValueError):
            shared.place_numbers(np.array([document]), np.array([place]))


def test_token_ids_fit_two_bytes_or_are_refused():
    assert records.id_bytes(np.array([1, 0xFFFF], np.uint32)) == b"\x01\x00\xff\xff"
    with pytest.raises(ValueError):
        records.id_bytes(np.array([0x10000], np.uint32))
