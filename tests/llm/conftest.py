import pytest

from clickmill.llm.common import batches, parcels
from tests.support.thresholds import tiny_thresholds


@pytest.fixture
def many_groups(monkeypatch):
    """Lower size and fan-out limits so a small corpus needs many chunks, blocks and message relays."""
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(batches, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)


@pytest.fixture
def as_if_huge(spark):
    """Simulate a large dataset: no broadcast joins, a low skew threshold and no partition coalescing."""
    with tiny_thresholds(spark):
        yield
