import pytest

TEXT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from texts, numbered from 0."""
    def make(texts, **more):
        rows = [(i, t, more.get("lang", "en"), more.get("source", "s"), len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, TEXT)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: none, blank, one word, repeats, a very long one, and characters beyond ASCII."""
    return [None, "", " \n\t ", "solo", "a b c a b c\n\nx\nx ", "a b c a b c\n\nx\nx ", "word " * 30_000, "é😀 Ünï code\r\nline", "x" * 50_000, "<b>5 & 6</b>"]
