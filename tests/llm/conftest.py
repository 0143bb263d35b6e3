import random
import tempfile

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, copy int, label string"


@pytest.fixture(scope="session")
def words():
    """Made-up words, in a fixed random order."""
    pick = random.Random(7)
    return lambda n: " ".join(f"w{pick.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows with nulls in every column, empty, blank, very long and repeated texts."""
    return [
        (1, None, "en", "a", 1, "x"), (2, "", "en", "b", None, None), (None, " \n\t", None, None, 1, "x"), (4, "one", "de", "a", 1, "x"),
        (5, "long " * 60_000, "en", "a", 1, "x"), (6, "same text here", "en", "b", 1, "x"), (6, "same text here", "en", "b", 1, "x"), (7, "é" * 30_000, "fr", "b", 1, "x"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def scratch_path():
    return tempfile.mkdtemp(prefix="slotwise-case-")
