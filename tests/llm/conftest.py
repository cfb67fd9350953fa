"""Fixtures of the corpus operators' tests; all texts in these tests are made up."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, source[, lang]]) rows."""

    def build(*rows, columns=COLUMNS):
        full = []
        for doc_id, text, *rest in rows:
            source = rest[0] if rest else "site"
            lang = rest[1] if len(rest) > 1 else "en"
            full.append((doc_id, text, lang, source, None if text is None else len(text)))
        return spark.createDataFrame(full, columns)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Nulls in every column, empty and very long texts, repeated rows and ids."""
    return documents(
        (1, None), (2, ""), (3, "\n \t\n"), (None, "alone without an id"), (None, None, None, None),
        (4, "same text twice"), (4, "same text twice"), (5, "same id"), (5, "other text"),
        (6, "word " * 60_000, None, None), (7, "x" * 200_000), (8, " " * 30_000 + "end"), (9, "één ünï çødé 漢字 🙂"),
    )
