import pytest

# Made-up texts with the odd cases that every operator must take.
ODD_TEXTS = [None, "", " \n\t", "word", "word", "Ünï ½ cödé  漢字 👍", "a b c d e f g " * 300, "x" * 20000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a repeated row, a null id, and extra columns named like results."""
    rows = [(i, text, "en" if i % 2 else None, "kept", 1.0) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[6], (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, score double").repartition(3)
