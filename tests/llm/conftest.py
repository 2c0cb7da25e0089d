"""Helpers for the text corpus tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, keys string, n long, label long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from {doc_id: text}, with extra columns whose names the operations use too."""

    def make(texts, repeat: bool = False):
        rows = [(i, t, None, "kept", 5, None) for i, t in texts.items()]
        return spark.createDataFrame(rows * (2 if repeat else 1), DOCS)

    return make
