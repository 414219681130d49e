"""Documents built for the corpus tests. All texts and credentials in them are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, spans string, start int, row int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "ru", "ta", "ne", "so", "vi", "du"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, ids=None):
    """A table with the columns of documents, and others whose names the operators might use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "web", None if t is None else len(t), "k", None, 7, 8) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Null, empty, blank, one word, a repeated row, no id, odd characters, and a long text.
ODD_TEXTS = [None, "", " \n\t ", "word", "same row", "same row", "no id", "é\xa0ü 漢字 \U0001f600 x", prose(1, 30_000)]
ODD_IDS = [0, 1, 2, 3, 4, 4, None, 7, 8]


def odd_documents(spark):
    return documents(spark, ODD_TEXTS, ODD_IDS)
