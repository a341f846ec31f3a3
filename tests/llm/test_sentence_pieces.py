import os
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gazet.llm import sentence_pieces

TEXTS = [
    "Plain words, and then more-or-less compounds.", "", " ", "a", " a", "a ", "  a   b", "a\n b", "\na\n\n\nb", "tab\there", "a\xa0b　c", "ünï çödé 日本語 🙂", "<s> a</s> <0x41>",
    "1234567 8.5%", "x" * 59, "x" * 60, "\n" + "hello" * 30, "end " + "many" * 2000, "Licensed under " * 5000, "é\x00", "internationalization antidisestablishmentarianism",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_are_the_library_s_own_and_decode_to_the_text(spark, path):
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    model = sentence_pieces.load(path, unigram=False)
    rows = [*((n, t, "x") for n, t in enumerate(TEXTS)), (50, None, "x"), (3, TEXTS[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sentence_pieces.encode(docs, model).withColumn("text", sentence_pieces.decode(F.col("ids"), model)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "no id" if r.doc is None else "" if r.doc == 50 else TEXTS[r.doc]
        assert (r.ids, r.text) == (own.encode(text), text)
    assert sentence_pieces.encode(docs.limit(0), model).count() == 0


def test_words_are_found_again_after_the_memory_of_seen_ones_is_full(spark, path, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KEPT_WORDS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    model = sentence_pieces.load(path, unigram=False)
    texts = spark.createDataFrame([(t,) for t in ["one two", "three four", "one two", "five one"]], "text string").coalesce(1)
    pieces = sentence_pieces.Pieces(model)
    letters, _, starts = pieces.words(["one two three four five"])
    words = [sentence_pieces._text(part) for part in np.split(letters, starts[1:])]
    try:
        assert {r.word for r in sentence_pieces.distinct_words(texts, model).collect()} == {w for w in words if len(w) > 1}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_unigram_path_is_the_best_of_all(spark):
    # A made-up piece table with log probabilities.
    pieces = [(p, n, s) for n, (p, s) in enumerate({"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -5.1, "aba": -6.2, "bab": -7.0, "abab": -8.5}.items())]
    score = {p: s for p, _, s in pieces}
    vocabulary = ["ababab", "aabba", "a", "axb", "babba"]

    def best(word):
        paths = []
        for size in range(len(word)):
            for inner in combinations(range(1, len(word)), size):
                at = [0, *inner, len(word)]
                parts = [word[a:b] for a, b in zip(at, at[1:])]
                if all(p in score or len(p) == 1 for p in parts):
                    paths.append((sum(score.get(p, -18.5) for p in parts), sum(1 << n for n in at)))
        return max(paths)[1]

    frame = spark.createDataFrame([(w,) for w in vocabulary], "word string")
    assert {r.word: r.cuts for r in sentence_pieces.segment(frame, pieces, True).collect()} == {w: best(w) for w in vocabulary}
