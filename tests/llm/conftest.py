"""Shared fixtures for the similarity join tests."""

import pytest

from tickfold.llm import links


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many payload rows each join in the test sends to tiles."""
    counts, original_tiles = [], links._tiles

    def tiles_spy(*args):
        df = original_tiles(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(links, "_tiles", tiles_spy)
    return counts
