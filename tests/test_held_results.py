"""Tests for buffering an Arrow function's output until its input is fully consumed."""

import pyarrow as pa
import pytest

from rostrum.operators import matrices
from rostrum.operators.matrices import buffer_output


@pytest.mark.parametrize("room", [1, 2**20])
def test_output_is_buffered_until_input_is_consumed(monkeypatch, room):
    monkeypatch.setattr(matrices, "_HELD_BYTES", room)
    batches = [
        pa.record_batch({"vector": [[0.5], [], None]})[:count] for count in range(4)
    ]
    input_iter = iter(batches)
    results = buffer_output(iter)(input_iter)
    assert next(results) == batches[0] and next(input_iter, None) is None
    assert list(results) == batches[1:]
    assert list(buffer_output(iter)(iter([]))) == []
