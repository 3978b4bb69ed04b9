import pytest

#: Rows that every document operation must bear: nulls, empty and long texts, repeated rows and ids.
ODD_DOCS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today.", "en", "a"),
    (1, "The quick brown fox jumps over the lazy dog near the river bank today.", "en", "a"),
    (2, None, None, None),
    (3, "", "en", None),
    (None, "words without an id stand here, and there are more than ten of them.", "en", "a"),
    (None, None, None, "a"),
    (5, " \t\n ", "de", "b"),
    (6, "long " + "text of many different words %d\n" * 3000 % tuple(range(3000)), "en", "a"),
    (7, "漢字 😀 ÀÉ x #$%", "zh", "c"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    from pyspark.sql import functions as F

    return spark.createDataFrame(ODD_DOCS, SCHEMA).withColumns({c: F.lit("own") for c in ("fp", "key", "row", "time", "n", "a")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
