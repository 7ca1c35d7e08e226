"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang[, source]]) tuples; lang defaults to en and source to web."""
    def make(*rows):
        full = [(*row, *("en", "web")[len(row) - 2:]) for row in rows]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in full], DOCUMENT_SCHEMA)
    return make
