import pytest

LONG = " ".join(f"word{i % 977} of{i % 13}" for i in range(9000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank and very long texts, ties, repeats, and columns whose names clash."""
    texts = [
        (1, "The tender was awarded to the lowest bidder in March."),
        (2, "The tender was awarded to the lowest bidder in March."),
        (3, None),
        (4, ""),
        (5, " \t\n"),
        (6, LONG),
        (7, LONG + " end"),
        (8, "<|endoftext|> 's “quotes” ÉTÉ İstanbul ΣΑΣ é \U0001f600 x"),
        (None, "no id"),
        (None, None),
        (9, "one"),
        (9, "one"),
        (10, "two words"),
    ]
    rows = [(i, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, k, k, "x", "y") for k, (i, t) in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, length int, score string, secrets string"
    return spark.createDataFrame(rows, columns)
