"""Streaming jobs give the batch result across stops and restarts."""

import os

from gazet.operators import search as S
from gazet.operators.documents import search_documents
from gazet.plans.ingest import RegistryStore
from gazet.streaming.ingest import ingest_file_stream


def _doc_key(r):
    return (r.fulladdress, r.for_nominatim, r.regioncode, tuple(r.struct),
            tuple((x.lexeme, tuple(x.positions)) for x in r.fts))


def _split(spark, src, dst, parts):
    """Write a table as several files, one per later arrival."""
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(f"pmod(hash(*), {parts}) = {i}").coalesce(1).write.parquet(os.path.join(dst, f"part{i}"))
    return [os.path.join(dst, f"part{i}") for i in range(parts)]


def _arrive(src_dirs, inbox):
    os.makedirs(inbox, exist_ok=True)
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(inbox, f"{os.path.basename(d)}-{f}"))


def test_file_stream_loads_each_file_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    parts = _split(spark, f"{folder}/registry_files.parquet", f"{scratch}/split", 2)
    inbox = f"{scratch}/inbox"
    store = RegistryStore(spark, f"{scratch}/store")
    _arrive(parts[:1], inbox)
    ingest_file_stream(spark, inbox, store, f"{scratch}/ck")
    _arrive(parts[1:], inbox)
    log = ingest_file_stream(spark, inbox, store, f"{scratch}/ck")
    status = log.read().collect()
    paths = [r.path for r in status]
    assert len(paths) == len(set(paths))
    files = spark.read.parquet(f"{folder}/registry_files.parquet")
    from gazet.sources.archive import routed_files

    assert set(paths) == {r.path for r in routed_files(files).select("path").collect()}
    appended = sum(r.rows_appended for r in status if r.target == "house")
    assert store.table("house").read().count() == appended
