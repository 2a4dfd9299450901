import pytest

ODD_TEXTS = [None, "", "   ", "?!", "one", "The same words again and again. " * 3, "The same words again and again. " * 3,
             "long text with many words " * 20_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null and repeated ids, odd texts, and extra columns with names that operators like to use."""
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, None if i == 2 else "a", "x")
            for i, t in enumerate(ODD_TEXTS)] + [(6, ODD_TEXTS[6], "en", "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _found string") \
        .selectExpr("*", "1 as score", "2 as f", "3 as _row", "4 as mix_slot", "5 as word").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
