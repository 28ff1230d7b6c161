"""Rows that the tests of this folder share."""

from __future__ import annotations

import pytest

#: Made up for the tests: nulls in every column, empty and blank texts, repeated rows, ties and one long text.
ODD = [
    (1, "one two three four five six", "en", "a"),
    (1, "one two three four five six", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, " \t\n ", None, "b"),
    (None, "ONE two three four five six", "fr", None),
    (5, "éa.b, 'tis 12 <|endoftext|> Σας J̌   x y\x1cz..,", "xx", "c"),
    (6, "long " * 9000 + "end", "en", "a"),
    (7, "日本語のテキスト 文字", "ja", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with awkward rows and with extra columns whose names the operators use themselves."""
    rows = [(*r, i, "x") for i, r in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, position long, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
