import pytest

from leaselight.operators import skew


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force the join strategies used for lookup tables that are too large to broadcast."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
