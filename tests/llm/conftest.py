import random

import pytest

SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu än êt".split()


def prose(rng, n):
    """Invented words, some common, with a full stop and a line break now and then."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + (".\n" if rng.random() < 0.05 else " ") for w in words)


def invented_documents():
    """Made-up rows: copies, near copies, shared passages, odd texts, and repeated and missing ids."""
    rng = random.Random(4)
    passage, boiler = prose(rng, 90), prose(rng, 40)
    texts = [prose(rng, rng.choice((3, 12, 60, 200, 500))) for _ in range(60)]
    base = prose(rng, 220)
    texts += [base] * 4
    for _ in range(25):  # near copies of one text, with zero to eight changed words
        words = base.split(" ")
        for at in rng.sample(range(len(words)), rng.randint(0, 8)):
            words[at] = prose(rng, 1).strip()
        texts.append(" ".join(words))
    texts += [prose(rng, 50) + passage + prose(rng, 50) for _ in range(12)]
    texts += [prose(rng, 80) + boiler for _ in range(12)]
    texts += ["again and again " * 300, "x" * 3000, "ab" * 900, "\n\nsame line here\nsame line here\n \nother\nsame line here"]
    texts += ["", " \n\t ", "!!", "12", "a", "a", "A b", "a b", None, None, "\x00zero\x00 byte", "😀 𝔘nicode " * 60]
    rows = [(i if i % 17 else i // 2, text, rng.choice(("en", "de", None)), rng.choice(("big",) * 4 + ("b", "ä", None)))
            for i, text in enumerate(texts)]
    return rows + [rows[5], rows[61], (None, texts[3], "en", "b"), (None, None, None, None)]


@pytest.fixture(scope="session")
def rows():
    return invented_documents()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    """The rows as a stored table with further columns whose names the jobs use too."""
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    (frame.selectExpr("*", "7 as row", "'x' as document", "0.5D as score", "1 as size", "text as spans", "2 as n",
                      "3 as `group`").repartition(3).write.parquet(path))
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
