import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gazet.llm import byte_bpe, queries, token_counts, token_files

TEXTS = [
    "Plain words, twice twice.", "", " ", "  two  spaces ", " lead", "trail ", "a\n b\n\n  c \t d", "don't I'll 12 34.5%", "ünï çödé 日本 語 🙂🙂",
    "<|endoftext|> is one token", "so is<|endoftext|>this <|endoftext|>", "<|endoftext|>", "a Ġb Ġ", "tab\there  nbsp  em", "x" * 3000, "one two " * 5000, "end\n", " \n", "a \nb",
]


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def whole(spec):
    """Ids and character offsets by encoding each text at once."""
    own = Tokenizer.from_str(spec)
    return lambda text: own.encode(text, add_special_tokens=False)


def test_encoding_by_words_is_encoding_whole_texts(spec, whole, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 3)
    own = byte_bpe.Encoder(spec)
    for _ in range(2):
        assert [x.tolist() for x in own.encode(TEXTS)] == [whole(t).ids for t in TEXTS]


@pytest.mark.parametrize("crossing", token_counts.RULES)
def test_sections_get_the_tokens_of_their_bytes(crossing):
    tokens, sections = [2, 3, 7, 7, 9], [1, 3, 3, 8, 9]
    want = np.zeros(5)
    for start, end in zip([0, *tokens], tokens):
        of = [next(n for n, e in enumerate(sections) if b < e) for b in range(start, end)]
        for n in of[:1] if crossing == "start" else of[-1:] if crossing == "end" else of:
            want[n] += 1 / (len(of) if crossing == "share" else 1)
    tokens = [2, 3, 7, 9]  # without the empty token, which belongs nowhere
    assert token_counts.section_counts(np.array(tokens), np.array(sections), crossing) == pytest.approx(want)


def test_paragraph_counts(spark, spec, whole):
    rows = [(n, t, n) for n, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", 1)], "doc_id long, text string, n_tokens long")
    for r in token_counts.count_tokens(docs, spec).collect():
        text = "no id" if r.doc is None else rows[r.doc][1] or ""
        starts = [a for a, _ in whole(text).offsets]
        lines = text.split("\n")
        assert r.n_tokens == len(starts) == sum(r.sections) and len(r.sections) == len(lines)
        if text.isascii():
            at = np.cumsum([0, *(len(x) + 1 for x in lines)])
            assert r.sections == [sum(a <= s < b for s in starts) for a, b in zip(at, at[1:])]
    fields = token_counts.count_tokens(docs, spec, fields=("text", "n_tokens"), crossing="share").where("doc = 0").first()
    assert len(fields.sections) == 2 and sum(fields.sections) == pytest.approx(fields.n_tokens)
    assert token_counts.count_tokens(docs.limit(0), spec).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 5000)
    assert sorted(token_files.slots(token_files.perfect_hash(keys), keys)) == list(range(5000))


def test_files_read_back(spark, scratch, whole, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 1000)
    monkeypatch.setattr(token_files, "BUCKET_KEYS", 5)
    rows = [(n * 7 % 101 - 3, t) for n, t in enumerate([*TEXTS, None])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    start, want = 0, []
    for doc, text in sorted(rows):
        ids = np.array([*whole(text or "").ids, 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_id_files(spark, scratch).collect())) == want


def test_unknown_repeated_and_missing_keys(spark, scratch, spec):
    docs = spark.createDataFrame([(5, "a", 1), (5, "a b", 2), (None, "c", 3)], "doc_id long, text string, key long")
    token_files.write_shards(docs, f"{scratch}/ids", spec, 2)
    places = token_files.read_shards(spark, f"{scratch}/ids")
    assert places.count() == 3
    token_files.write_shards(docs.limit(0), f"{scratch}/none", spec, 2)
    assert token_files.read_shards(spark, f"{scratch}/none").count() == 0
    keys = spark.createDataFrame([(5,), (None,), (6,), (5,)], "k long")
    assert {r.key for r in token_files.look_up(keys, token_files.build_index(places, 2), 2).collect()} == {5, token_files.NO_KEY}
