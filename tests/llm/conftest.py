import random

import pytest

from smogscope.llm.jobs import default_vocabulary

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def invented_documents(seed: int = 4, count: int = 120) -> list[tuple]:
    """Rows made up for the tests: plain texts, copies, near copies and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)] + ["Ünder", "naïve", "42nd"]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, make(rng.randint(1, 150)), "en", "a", 1) for i in range(count)]
    long_text = make(9000)
    near = make(400).split(" ")
    rows += [(1000 + i, " ".join(near[:i] + ["changed"] + near[i + 1 :]), "en", "a", 1) for i in range(0, 40, 4)]
    rows += [(2000 + i, rows[3][1], "en", "hot", 1) for i in range(60)]
    rows += [
        (3000, None, None, None, None), (3001, "", "en", "a", 0), (3002, " \n\t", "en", "a", 3), (None, "no id here", "en", None, 9),
        (3003, "x", "en", "a", 1), (3004, long_text, "en", "a", 1), (3005, "one  two\n\nthree   four\tfive", "en", "a", 1),
        rows[5], rows[5], (5, "the same id with another text", "en", "a", 1), (3006, "...!!! ???", "en", "a", 1),
        (3007, "ends with a space ", "en", "a", 1), (3008, "A" * 5000, "en", "a", 1),
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def rows():
    return invented_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The invented documents with two more columns named like results."""
    df = spark.createDataFrame(rows, SCHEMA)
    return df.repartition(5).selectExpr("*", "1 AS score", "'x' AS at", "source AS keep_id")


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return default_vocabulary()
