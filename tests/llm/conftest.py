"""Fixtures for the corpus operators: rows that the tests build, as a table of documents."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function from (doc_id, text, source) rows to a table with an extra column whose name clashes with results."""

    def build(rows):
        schema = "doc_id long, text string, source string, key long, size string"
        return spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " ", "\t\n", "a", "é", "word " * 3000, "x" * 5000, "𝒳 and ß", "a b c d e f g", "a b c d e f g"]
