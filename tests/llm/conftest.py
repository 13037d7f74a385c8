"""Small documents for the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a table of documents from (id, text, language, source) or shorter rows."""
    def build(*rows):
        full = [(*row, *[None] * (4 - len(row))) for row in rows]
        return spark.createDataFrame([(*row, None if row[1] is None else len(row[1])) for row in full], DOCUMENTS)

    return build
