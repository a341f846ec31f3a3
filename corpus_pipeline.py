"""From raw documents to training ids: each stage works on all that the one before kept.

``STAGES`` names the stages in order. A stage takes ``(spark, docs, folder)`` and returns its
rows with the columns of ``documents``; the last returns ids. ``run`` writes each stage's
result to the session's shared folder and goes on from there.

In every stage a NULL text is an empty one, repeated rows are documents of their own
unless the stage is there to remove them, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazet.llm import decontaminate, language, line_dedup, sentence_pieces, simhash
from gazet.llm.queries import table, tokenizer_file
from gazet.session import scratch_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the collection's labels name; texts without letters go."""
    return language.in_known_languages(docs, language.learn(docs))


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines found in ten or more documents stay only where they stand first; no document goes."""
    cut = line_dedup.drop_repeated_lines(docs, min_docs=10, keep_first=True)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents whose fingerprints link up, the one with the smallest id."""
    return simhash.one_of_each(docs, shingle_words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark, in whatever order."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    model = sentence_pieces.load(tokenizer_file("piece_bpe_32k.model"), unigram=False)
    return sentence_pieces.encode(docs, model).select(F.col("doc").alias("doc_id"), F.col("ids").alias("piece_ids"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", fresh_lines),
    ("SimHash near-dedup", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    path = scratch_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{n}")
        docs = spark.read.parquet(f"{path}/{n}")
    return docs
