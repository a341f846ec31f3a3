import hashlib
from collections import defaultdict

import pytest

from gazet.llm import line_dedup, queries

SCHEMA = "doc_id long, text string, __doc string"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(UPPER)


def expected(rows, min_docs, keep_first):
    """Kept text of each row, by going through all lines in order."""
    docs, first = defaultdict(set), {}
    for doc, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        for pos, line in enumerate((text or "").split("\n")):
            docs[key(line)].add((doc, text))
            first.setdefault(key(line), (doc, text, pos))
    return [
        (doc, "\n".join(
            line for pos, line in enumerate((text or "").split("\n"))
            if not key(line) or len(docs[key(line)]) < min_docs or (keep_first and first[key(line)] == (doc, text, pos))))
        for doc, text, *_ in rows
    ]


@pytest.fixture(scope="module")
def rows():
    texts = ["Same line\nown 1", " same LINE\t\nown 2\n\nsame line", "É\nsame line", "é\nother", None, "", "\n", "x\n" * 200 + "same line"]
    made = [(n, t, "clash") for n, t in enumerate(texts)]
    return [*made, made[1], (None, "same line\nno id", None), (50, "long " * 30_000 + "\nOTHER", None)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("min_docs", [2, 5])
def test_agrees_with_going_through_all_lines(spark, rows, min_docs, keep_first):
    docs = spark.createDataFrame(rows, SCHEMA.replace("__doc", "pos"))
    got = line_dedup.drop_repeated_lines(docs, min_docs=min_docs, keep_first=keep_first)
    assert got.columns == docs.columns
    order = lambda pairs: sorted(((d, t or "") for d, t in pairs), key=str)
    assert order((r.doc_id, r.text) for r in got.collect()) == order(expected(rows, min_docs, keep_first))


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_counts_and_digests(spark, scratch):
    rows = [(n, f"Shared\nown {n}\nrare {n // 9}") for n in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in queries.line_dedup_report(spark, scratch).collect():
        kept = "\n".join(rows[r.doc_id][1].split("\n")[1:])
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (3, 1, hashlib.sha256(kept.encode()).hexdigest())
