"""Each stage, and all of them in turn, over documents made up for the test."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BAD = "you are a grumbleflix and nobody likes a grumbleflix here"
QUESTION = "which of these rivers flows north through the old town of the seven mills"


WORDS = [a + b + c for a in "bdfklmnprst" for b in ("a", "e", "io", "ou") for c in ("n", "rd", "st", "l", "")]


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("corpus"))
    known = [(1000 + i, prose(i, 60) + (f" {BAD} {i}" if i % 2 else ""), "en", "s", 1) for i in range(200)]
    near = prose(500).split()
    rows = [
        (None, f"{BAD} again"),
        (1, f"{BAD} once more"),
        (1, prose(1)),
        (2, None),
        (3, ""),
        (4, " ".join(near)),
        (5, " ".join([*near[:-1], "other"])),
        (5, prose(6)),
        (None, " ".join(near)),
        (None, prose(7)),
        (None, prose(7)),
        (None, f"{prose(8)} {QUESTION} {prose(9)}"),
        (6, f"{prose(10)} {QUESTION}"),
        (6, prose(11)),
        (7, f"a first line\nof three that\nstand in two texts\n{prose(12)}"),
        (8, f"{prose(13)}\na first line\nof three that\nstand in two texts"),
    ]
    docs = [(i, t, None, "odd", None if t is None else len(t)) for i, t in rows]
    spark.createDataFrame(known + docs, SCHEMA).repartition(3).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([(i, j % 2) for j, (i, *_) in enumerate(known)], "doc_id long, toxic int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([("b", QUESTION)], "item_id string, text string").selectExpr("1L item_id", "text").write.parquet(f"{at}/benchmark.parquet")
    return at


def odd(df):
    """Ids and first words of the documents with odd ids."""
    return sorted(((r.doc_id or 0, " ".join((r.text or "").split()[:3])) for r in df.where("source = 'odd'").collect()))


def first(seed, n=80):
    return " ".join(prose(seed, n).split()[:3])


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go_whatever_their_id(spark, folder):
    docs = documents(spark, folder)
    left = P.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    gone = set(odd(docs)) - set(odd(left))
    assert gone == {(0, "you are a"), (1, "you are a")}
    assert len(odd(docs)) - len(odd(left)) == 2


def test_repeated_lines_go(spark, folder):
    left = {r.doc_id: r for r in P.drop_repeated_lines(spark, documents(spark, folder), folder).where("doc_id in (7, 8)").collect()}
    assert left[7].text.startswith("a first line") and left[8].text == prose(13)
    assert left[8].n_chars == len(prose(13))


def test_one_near_duplicate_stays(spark, folder):
    docs = documents(spark, folder)
    left = odd(P.drop_near_duplicates(spark, docs, folder))
    # Of rows 4, 5 and one without an id, and of two equal ones without an id, one each is left.
    assert len(odd(docs)) - len(left) == 3
    assert (4, first(500)) in left and (5, first(500)) not in left and (5, first(6)) in left
    assert left.count((0, first(7))) == 1


def test_contaminated_documents_go_whatever_their_id(spark, folder):
    docs = documents(spark, folder)
    left = odd(P.drop_contaminated(spark, docs, folder))
    assert set(odd(docs)) - set(left) == {(0, first(8)), (6, first(10))}
    assert len(odd(docs)) - len(left) == 2


def test_run(spark, folder):
    got = P.run(spark, folder)
    left = sorted((r.doc_id or 0, " ".join((r.text or "").split()[:3])) for r in got.where("doc_id is null or doc_id < 1000").collect())
    assert left == sorted(
        [(1, first(1)), (2, ""), (3, ""), (4, first(500)), (5, first(6)), (0, first(7)), (6, first(11)), (7, "a first line"), (8, first(13))]
    )


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
