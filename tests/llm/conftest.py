"""Fixtures that exercise large-table code paths on small inputs."""

import pytest

from routelake.llm import blocks, collocations, exchange, pieces, resampling


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the block size and fan-out to force many blocks, many shards and relay stages."""
    for module in (blocks, collocations, pieces):
        monkeypatch.setattr(module, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(resampling, "SLICE_BYTES", 4000)
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
