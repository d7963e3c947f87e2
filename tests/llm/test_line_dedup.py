import random

from ledgerline.llm.line_dedup import remove_repeated_lines


def brute(docs, size=3):
    """Texts in id order; a document is an (id, text) pair."""
    first, out = {}, {}
    for key in sorted(set(docs), key=lambda d: d[0]):
        if key[1] is None:
            continue
        lines, gone = key[1].split("\n"), set()
        for at in range(len(lines) - size + 1):
            w = tuple(lines[at : at + size])
            if not any(x.strip(" ") for x in w):
                continue
            if w not in first:
                first[w] = key, at
            else:
                doc, was = first[w]
                gone.update(range(max(at, was + size) if doc == key else at, at + size))
        out[key] = "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)
    return [(i, *out.get((i, t), (None, 0))) for i, t in docs]


def test_equals_removal_by_hand(spark):
    rng = random.Random(5)
    docs = [(i, "\n".join(rng.choices(["a", "b", "", " ", "é"], k=rng.randint(1, 12)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "x\nx\nx\nx\nx\nx\nx"), (203, "p\nq\nr\ns"), (204, "0\np\nq\nr\ns\n1")]
    docs += [(204, "0\np\nq\nr\ns\n1"), (205, "a\nb"), (206, "\n".join(map(str, range(20000))))]
    d = spark.createDataFrame([(*x, i, 7) for i, x in enumerate(docs)], "doc_id long, text string, line int, gone int")
    out = remove_repeated_lines(d, removed_col="n")
    assert out.columns == [*d.columns, "n"]
    got = [(r.doc_id, r.text, r.n) for r in out.orderBy("line").collect()]
    assert got == brute(docs)
    assert (202, "x\nx\nx", 4) in got and (204, "0\n1", 4) in got
    assert remove_repeated_lines(d.limit(0)).count() == 0


def test_null_ids_come_first(spark):
    d = spark.createDataFrame([(1, "a\nb\nc\nd"), (None, "a\nb\nc")], "doc_id long, text string")
    assert {tuple(r) for r in remove_repeated_lines(d).collect()} == {(1, "d"), (None, "a\nb\nc")}


def test_white_space_lines_are_blank(spark):
    """Texts with Windows line ends, as if copied, keep their empty lines."""
    text = "one{}\r\n\r\n\t\r\n\x0b\r\n\r\ntwo{}"
    d = spark.createDataFrame([(i, text.format(i, i)) for i in range(3)], "doc_id long, text string")
    assert {r.text for r in remove_repeated_lines(d).collect()} == {text.format(i, i) for i in range(3)}
