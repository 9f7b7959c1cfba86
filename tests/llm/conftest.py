"""Fixtures specific to the corpus tests."""

import pytest

from shelfcast.llm import hot_groups
from shelfcast.operators import joins


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with default settings, and with size-based broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(hot_groups, "MAX_HOT_KEYS", 6)
