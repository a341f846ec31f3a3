"""Tokenizing and stemming of Russian address text."""

from pyspark.sql import functions as F

from gazet.functions.text import stem_vocabulary, tokenize


def _tokens(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(tokenize(F.col("text")).alias("t")).first()
    return None if row.t is None else [(t.pos, t.token, t.cls) for t in row.t]


def test_tokenize_words_numbers_and_compounds(spark):
    got = _tokens(spark, "Ул. Северо-Западная, д. 12")
    assert got == [
        (1, "ул", "word"), (2, "северо-западная", "compound"), (3, "северо", "part"),
        (4, "западная", "part"), (5, "д", "word"), (6, "12", "uint"),
    ]


def test_tokenize_drops_latin_only_words_and_empty_text(spark):
    assert [t[1] for t in _tokens(spark, "moscow Тверская")] == ["тверская"]
    assert _tokens(spark, "   ") == []
    assert _tokens(spark, None) is None


def test_snowball_stems(spark):
    words = ["улица", "ленина", "садовая", "московская", "набережная", "октября", "красной", "12"]
    df = spark.createDataFrame([(w,) for w in words], "token string")
    got = {r.token: r.lexeme for r in stem_vocabulary(df).collect()}
    assert got == {
        "улица": "улиц", "ленина": "ленин", "садовая": "садов", "московская": "московск",
        "набережная": "набережн", "октября": "октябр", "красной": "красн", "12": "12",
    }


def test_yo_is_folded_before_stemming(spark):
    df = spark.createDataFrame([("зелёная",), ("зеленая",)], "token string")
    lexemes = {r.lexeme for r in stem_vocabulary(df).collect()}
    assert len(lexemes) == 1
