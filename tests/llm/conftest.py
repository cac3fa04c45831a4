from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts_of(spark):
    """Make a ``documents``-like table of made-up texts, with a column that clashes with internal names."""
    def make(*texts, ids=None):
        rows = [(i, t, "en", 1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    return make
