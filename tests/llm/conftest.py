"""Small corpora that the tests build; all texts are made up."""

import random

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Rows (doc_id, text) with copies, shared passages, repeated ids and odd texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)] + ["É", "漢字", "x|y"]
    passages = [" ".join(rng.choices(vocabulary, k=n)) for n in (12, 13, 14, 40, 80)]
    rows = []
    for doc_id in range(120):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts.append(" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))))
            if rng.random() < 0.5:
                parts.append(rng.choice(passages))
        rows.append((doc_id * 3, rng.choice([" ", "\n", "  \t"]).join(parts)))
    rows += [(1, None), (2, ""), (4, " \n "), (5, "word"), (7, "a " * 300), (8, "a " * 40), (10, "z" * 3000),
             (11, rows[0][1]), (13, rows[0][1]), (13, rows[0][1]), (14, "A B\x1fC d\x85e   f"), (None, rows[1][1])]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus with a column whose name the results use as well."""
    return spark.createDataFrame([(i, t, "x") for i, t in corpus], "doc_id long, text string, keys string").repartition(5)
