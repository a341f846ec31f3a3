"""Russian address text analysis as Spark column expressions.

Three steps turn free text into lexemes, the same for search documents and
for queries:

* ``tokenize`` splits lower-cased text into positioned tokens of chosen
  classes (words, hyphenated compounds and their parts, integers);
* stop words keep their position but yield no lexeme;
* ``stem`` applies the Snowball Russian stemming rules, written as a chain of
  regular-expression rewrites on a column, so stemming runs inside the JVM on
  the distinct vocabulary only.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Token classes. The default set indexes words, hyphenated compounds, their
# parts and integers; 'alnum' (digits and letters together, as in 40а),
# 'mixed' (hyphenations such as 1-я) and 'file' (12/3, 1.5) are dropped
# unless asked for.
DEFAULT_CLASSES = ("word", "compound", "part", "uint", "int")
ALL_CLASSES = DEFAULT_CLASSES + ("alnum", "mixed", "file")
NUMBER_CLASSES = ("uint", "int")

# Address words that carry no search value: type names and their
# abbreviations, as used in the registry (distinct, in their usual order).
ADDRESS_STOP_WORDS = """
а автономный администрация ал аллея ао арбан аул бульвар владение влд волость г г-ж гараж го город
городской гп д дачный двлд деревня дом домовладение зал зд здание зона к к-цо кв квар квартал квартира
километр киш кишлак км кольцо кордон корпус кп край линия лн слобода м массив микрорайон мкр
муниципальный населенный нп о обл область окр округ оф п пав павильон парк пгт пер переезд переулок
пл площадь пом помещ помещение пос поселение пр пр-д пр-к проезд прос просека просп пункт р-н разъезд
район респ республика рзд с-к с-р село сельское сельсовет сквер сл соор сооружение сп спуск ст станица
станция стр строение территория тракт туп тупик у ул улус ус усадьба х хутор э эт этаж улица б
""".split()


@lru_cache(maxsize=1)
def _common_russian() -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("russian"))


def default_stop_words() -> tuple[str, ...]:
    """The common Russian stop list shipped with Spark plus the address list."""
    words = {w.strip().lower() for w in _common_russian() + tuple(ADDRESS_STOP_WORDS)}
    return tuple(sorted(w for w in words if w))


def normalize_stop_words(words) -> tuple[str, ...]:
    return tuple(sorted({w.strip().lower() for w in words if w and w.strip()}))


TOKEN = T.StructType([T.StructField("token", T.StringType()), T.StructField("cls", T.StringType())])
TOKENS = T.ArrayType(TOKEN)


def _empty() -> Column:
    return F.array().cast(TOKENS)


# A chunk is digit runs joined by '/' or '.' (letters may follow the digits, as in
# 12/3а, but '5.кв' is a number and a word), or a run of letters and digits joined by single hyphens. Everything else separates.
JOINED_DIGITS = r"\p{N}+(?:[/.]\p{N}[\p{L}\p{N}]*)+"
CHUNK = JOINED_DIGITS + r"|[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*"


def _tok(x: Column, cls: str) -> Column:
    return F.struct(x.alias("token"), F.lit(cls).alias("cls"))


def _letters(x: Column) -> Column:
    """A letter run or a hyphenated letter compound; ASCII-only runs are dropped."""
    has_cyrillic = x.rlike("[^a-z-]")
    parts = F.transform(
        F.filter(F.split(x, "-"), lambda p: p.rlike("[^a-z]")), lambda p: _tok(p, "part")
    )
    compound = F.concat(F.array(_tok(x, "compound")), parts)
    return (
        F.when(~has_cyrillic, _empty())
        .when(x.contains("-"), compound)
        .otherwise(F.array(_tok(x, "word")))
    )


def _chunk_tokens(c: Column) -> Column:
    head = F.regexp_extract(c, r"^(\p{L}+(?:-\p{L}+)*|[0-9]+)", 1)
    signed = F.transform(F.regexp_extract_all(c, F.lit(r"-[0-9]+"), 0), lambda s: _tok(s, "int"))
    head_tokens = F.when(head.rlike("^[0-9]+$"), F.array(_tok(head, "uint"))).otherwise(_letters(head))
    return (
        F.when(c.rlike(f"^{JOINED_DIGITS}$"), F.array(_tok(c, "file")))
        .when(c.rlike(r"^\p{L}+(?:-\p{L}+)*$"), _letters(c))
        .when(c.rlike("^[0-9]+$"), F.array(_tok(c, "uint")))
        .when(c.rlike(r"^(?:\p{L}+(?:-\p{L}+)*|[0-9]+)(?:-[0-9]+)+$"), F.concat(head_tokens, signed))
        .when(~c.contains("-"), F.array(_tok(c, "alnum")))
        .otherwise(F.array(_tok(c, "mixed")))
    )


def tokenize(text: Column, classes=DEFAULT_CLASSES) -> Column:
    """Tokens of ``text`` in the given classes, as ``array<struct<pos, token, cls>>``.

    Text is lower-cased first. Positions count kept tokens from 1, so dropped
    classes take no position; a compound takes one position for the whole and
    one for each of its parts.
    """
    chunks = F.regexp_extract_all(F.lower(text), F.lit(CHUNK), 0)
    flat = F.flatten(F.transform(chunks, _chunk_tokens))
    kept = F.filter(flat, lambda t: t["cls"].isin(list(classes)))
    return F.transform(
        kept,
        lambda t, i: F.struct(
            (i + 1).cast("int").alias("pos"), t["token"].alias("token"), t["cls"].alias("cls")
        ),
    )


# --- Snowball Russian stemmer -------------------------------------------------
# Endings of the published algorithm, grouped by class. Endings in a "after
# а/я" group only count when the letter before them is а or я.
_V = "аеиоуыэюя"
PERFECTIVE_GERUND_1 = "в вши вшись"
PERFECTIVE_GERUND_2 = "ив ивши ившись ыв ывши ывшись"
ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_1 = "ем нн вш ющ щ"
PARTICIPLE_2 = "ивш ывш ующ"
REFLEXIVE = "ся сь"
VERB_1 = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
VERB_2 = (
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю"
)
NOUN = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я"
)

# RV starts after the first vowel; R2 after vowel, non-vowel, vowel, non-vowel.
_RV = f"^([^{_V}]*[{_V}].*?)"
_R2 = f"^([^{_V}]*[{_V}]+[^{_V}]+[{_V}]+[^{_V}].*?)"


def _alt(words: str) -> str:
    return "|".join(sorted(words.split(), key=len, reverse=True))


def _ending(plain: str, after_a: str = "") -> str:
    """Longest ending in RV; ``$2`` keeps the а/я that an ending may need."""
    if after_a:
        return f"{_RV}(?:(?:{_alt(plain)})|([ая])(?:{_alt(after_a)}))$"
    return f"{_RV}(?:{_alt(plain)})$"


GERUND_RE = _ending(PERFECTIVE_GERUND_2, PERFECTIVE_GERUND_1)
REFLEXIVE_RE = _ending(REFLEXIVE)
ADJECTIVE_RE = _ending(ADJECTIVE)
PARTICIPLE_RE = _ending(PARTICIPLE_2, PARTICIPLE_1)
VERB_RE = _ending(VERB_2, VERB_1)
NOUN_RE = _ending(NOUN)


def stem_steps(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add column ``out``, the Snowball Russian stem of lower-case ``col``.

    Each step is its own projection, so every rewrite is evaluated once per
    word and the generated code stays small.
    """
    c = F.col
    steps = df.withColumn("_w", F.translate(c(col), "ё", "е"))
    steps = steps.withColumn("_g", F.regexp_replace(c("_w"), GERUND_RE, "$1$2"))
    steps = steps.withColumn("_r", F.regexp_replace(c("_w"), REFLEXIVE_RE, "$1"))
    steps = steps.withColumn("_a", F.regexp_replace(c("_r"), ADJECTIVE_RE, "$1"))
    steps = steps.withColumn("_v", F.regexp_replace(c("_r"), VERB_RE, "$1$2"))
    steps = steps.withColumn(
        "_s1",
        F.when(c("_g") != c("_w"), c("_g"))
        .when(c("_a") != c("_r"), F.regexp_replace(c("_a"), PARTICIPLE_RE, "$1$2"))
        .when(c("_v") != c("_r"), c("_v"))
        .otherwise(F.regexp_replace(c("_r"), NOUN_RE, "$1")),
    )
    steps = steps.withColumn("_s2", F.regexp_replace(c("_s1"), f"{_RV}и$", "$1"))
    steps = steps.withColumn("_s3", F.regexp_replace(c("_s2"), f"{_R2}ость?$", "$1"))
    steps = steps.withColumn("_sup", F.regexp_replace(c("_s3"), f"{_RV}ейше?$", "$1"))
    steps = steps.withColumn(
        out,
        F.when(c("_sup") != c("_s3"), F.regexp_replace(c("_sup"), f"^([^{_V}]*[{_V}].*?н)н$", "$1"))
        .when(c("_s3").rlike(f"{_RV}нн$"), F.regexp_replace(c("_s3"), "н$", ""))
        .when(c("_s3").rlike(f"{_RV}ь$"), F.regexp_replace(c("_s3"), "ь$", ""))
        .otherwise(c("_s3")),
    )
    return steps.drop("_w", "_g", "_r", "_a", "_v", "_s1", "_s2", "_s3", "_sup")


def stem_vocabulary(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Map each distinct token to its lexeme; tokens with a digit are their own lexeme.

    Runs on the distinct vocabulary, so every word is stemmed once however
    often it occurs.
    """
    vocab = tokens.select(F.col(token_col).alias("token")).where(F.col("token").isNotNull()).distinct()
    stemmed = stem_steps(vocab, "token", "_stem")
    is_number = F.col("token").rlike(r"\p{N}")
    return stemmed.select("token", F.when(is_number, F.col("token")).otherwise(F.col("_stem")).alias("lexeme"))


def is_stop(token: Column, stop_words) -> Column:
    return token.isin(list(stop_words))


def session_stop_words(spark: SparkSession | None = None, stop_words=None) -> tuple[str, ...]:
    return default_stop_words() if stop_words is None else normalize_stop_words(stop_words)
