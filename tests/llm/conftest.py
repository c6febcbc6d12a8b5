import pytest

# Made up for the tests: none of these names, numbers or keys belongs to anyone.
ODD_TEXTS = [None, "", " \n\t ", "word", "Word", "ä ö   \U0001f600", "x" * 50_000, "a b c " * 5_000]


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Odd texts, a repeated row, rows without an id, and columns whose names may clash."""
    rows = [(i, text, "kind", 1) for i, text in enumerate(ODD_TEXTS)] + [(1, "", "kind", 1), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string, count int")


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.where("doc_id < 0")
