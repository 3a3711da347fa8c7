"""Small document tables for the tests; all texts are made up."""

import random

WORDS = "alpha beta gamma delta river stone lamp cloud paper green table window seven eight over under".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


LONG = sentence(1, 3000)
SHARED = "This notice of the imaginary harbour office was copied into several unrelated documents at once."
TEXTS = {
    1: sentence(2, 120), 2: None, 3: "", 4: " \n\t ", 5: "word", 6: "a" * 700, 7: LONG, 8: sentence(2, 120),
    9: sentence(2, 119) + " changed", 10: sentence(3, 80) + "\n" + SHARED, 11: SHARED + "\n" + sentence(4, 60),
    12: "two  words▁ here <|endoftext|> 日本語 😀\x00 end", 13: "word", 14: sentence(5, 40) + "\n" + sentence(5, 40),
    15: "  " + sentence(2, 120).replace(" ", "  "), 16: LONG + " and more",
}
SCHEMA = "doc_id long, text string, lang string, kept boolean, n_tokens string"


def documents(spark, texts=None):
    """The documents with further columns whose names the results use too."""
    rows = [(i, text, None if i % 5 == 0 else "en", None, "x") for i, text in (TEXTS if texts is None else texts).items()]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found
