"""Text analysis over DataFrames: tokens, stop words and lexemes per text.

``lexemes_of`` analyses a column of texts into positioned lexemes. Stemming
happens once per distinct token (``stem_vocabulary``) and is joined back, so
the cost follows the vocabulary, not the text volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazet.functions.text import (
    DEFAULT_CLASSES,
    default_stop_words,
    is_stop,
    normalize_stop_words,
    stem_vocabulary,
    tokenize,
)

TOKS_TYPE = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("lexeme", T.StringType()),
]))


def stop_list(stop_words=None) -> tuple[str, ...]:
    return default_stop_words() if stop_words is None else normalize_stop_words(stop_words)


def token_rows(df: DataFrame, keys: list[str], text_col: str, classes=DEFAULT_CLASSES) -> DataFrame:
    """One row per kept token: ``keys..., pos, token, cls``; texts without tokens give none."""
    t = df.select(*keys, F.explode(tokenize(F.col(text_col), classes)).alias("_t"))
    return t.select(*keys, F.col("_t.pos").alias("pos"), F.col("_t.token").alias("token"),
                    F.col("_t.cls").alias("cls"))


def stemmed_token_rows(df: DataFrame, keys: list[str], text_col: str, stop_words=None,
                       classes=DEFAULT_CLASSES) -> DataFrame:
    """Token rows with ``stop`` and ``lexeme`` (NULL for stop words)."""
    stop = stop_list(stop_words)
    tok = token_rows(df, keys, text_col, classes).withColumn("stop", is_stop(F.col("token"), stop))
    vocab = stem_vocabulary(tok.where(~F.col("stop")))
    joined = tok.join(vocab, "token", "left")
    return joined.select(*keys, "pos", "token", "cls", "stop",
                         F.when(F.col("stop"), F.lit(None)).otherwise(F.col("lexeme")).alias("lexeme"))


def lexemes_of(df: DataFrame, key: str, text_col: str, stop_words=None,
               classes=DEFAULT_CLASSES) -> DataFrame:
    """Per distinct ``key``: ``toks`` (positioned lexemes, stop words left out) and ``ntok``.

    ``ntok`` is the number of positions the text uses, stop words included,
    so that texts joined one after another can be numbered consecutively.
    """
    rows = stemmed_token_rows(df, [key], text_col, stop_words, classes)
    grouped = rows.groupBy(key).agg(
        F.array_sort(F.collect_list(
            F.when(F.col("lexeme").isNotNull(), F.struct("pos", "lexeme"))
        )).alias("toks"),
        F.max("pos").cast("int").alias("ntok"),
    )
    return grouped
