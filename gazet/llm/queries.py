"""The operators of this package over the tables of a folder, with production settings.

Each function takes ``(spark, folder)``, reads ``documents`` or ``embeddings`` whole and
returns one row for each document, query or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazet.llm import decontaminate, language, license_scan, line_dedup, quality, secret_scan, sentence_pieces, simhash, token_counts, token_files, vector_search
from gazet.llm.license_notices import NOTICES, TELLING
from gazet.session import scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names; it lies on the driver."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found in ten or more documents go everywhere; counts and a digest of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    bitmaps = line_dedup.repeated_line_bitmaps(docs, min_docs=10, keep_first=False)
    dropped = F.col("__dropped")
    return line_dedup.with_bitmaps(docs, bitmaps).select(
        "doc_id",
        F.size(line_dedup.text_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        line_dedup.dropped_count(dropped).alias("n_dropped"),
        F.sha2(line_dedup.kept_lines(F.col("text"), dropped), 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of the near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        F.col("doc").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def paragraph_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its paragraphs; a token over a line's end counts where it starts."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as spec:
        counted = token_counts.count_tokens(table(spark, folder, "documents"), spec.read(), crossing="start")
    return counted.select(F.col("doc").alias("doc_id"), "n_tokens", F.col("sections").cast("array<bigint>").alias("paragraph_tokens"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to files in order of doc_id, find each by key and read it back."""
    docs = table(spark, folder, "documents")
    path = scratch_folder(spark, "token-files")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as spec:
        token_files.write_shards(docs, path, spec.read(), end_id=2)
    places = token_files.read_shards(spark, path).checkpoint()
    buckets = places.count() // token_files.BUCKET_KEYS + 1
    index = token_files.build_index(places, buckets)
    found = token_files.look_up(docs.select("doc_id"), index, buckets)
    return (
        found.join(places.drop("key"), ["shard", "place"]).join(F.broadcast(token_files.shard_starts(places)), "shard")
        .select(F.col("key").alias("doc_id"), (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models of three quarters of the documents whose language is known."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language.id_part(F.col("doc_id"), 4) == 2
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select(
        F.col("doc").alias("doc_id"), (language.id_part(F.col("doc"), 4) == 2).alias("held_out"), "lang_pred", "score", "nats", "rejected")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by its nearest labelled documents, from a sample of four fifths of the labels."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    space = quality.fit(docs, labels.where(language.id_part(F.col("doc_id"), 5) != 0))
    return quality.score(docs, space).select(
        F.col("doc").alias("doc_id"), (language.id_part(F.col("doc"), 5) == 0).alias("held_out"),
        "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners, by inner product, of every twentieth vector among all others."""
    found = vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with each benchmark item of which it holds three fifths of the words, in any order."""
    found = decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "coverage", "tiles")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document: which license, how much of the notice matches, and where it stands."""
    found = license_scan.find_licenses(table(spark, folder, "documents"), NOTICES, telling=TELLING)
    return found.select(F.col("doc").alias("doc_id"), F.explode("finds").alias("find")).select("doc_id", "find.*")


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and a digest of the text that they decode to."""
    model = sentence_pieces.load(tokenizer_file("piece_bpe_32k.model"), unigram=False)
    found = sentence_pieces.encode(table(spark, folder, "documents"), model)
    return found.select(F.col("doc").alias("doc_id"), F.col("ids").alias("piece_ids"), F.sha2(sentence_pieces.decode(F.col("ids"), model), 256).alias("text_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the three general kinds with a digest of their places, and the places of all kinds."""
    def places(finds: Column) -> Column:
        return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("finds", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    general = [r.kind for r in (secret_scan.ASSIGNED, secret_scan.ACCESS_KEY, secret_scan.HEX_KEY)]
    return secret_scan.find_secrets(table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"),
        *map(count, general),
        F.sha2(places(F.filter("finds", lambda f: f["kind"].isin(general))), 256).alias("base_sha256"),
        places(F.col("finds")).alias("spans"),
    )
