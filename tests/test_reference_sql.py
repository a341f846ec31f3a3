"""Jobs against plain-SQL statements of the same results, run in DuckDB over the same tables."""

import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from gazet.plans import assembly, audit, ingest

CASES = {
    "current_versions": (assembly.current_versions_job, assembly.CURRENT_VERSIONS_SQL),
    "one_per_key": (assembly.one_per_key_job, assembly.ONE_PER_KEY_SQL),
    "object_labels": (assembly.object_labels_job, assembly.OBJECT_LABELS_SQL),
    "family_union": (ingest.family_union_job, ingest.FAMILY_UNION_SQL),
    "path_consistency": (audit.path_consistency_job, audit.PATH_CONSISTENCY_SQL),
    "duplicate_loads": (audit.duplicate_loads_job, audit.DUPLICATE_LOADS_SQL),
    "descendant_counts": (audit.descendant_counts_job, audit.DESCENDANT_COUNTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    path = os.path.join(data_dir, folder)
    df = job(spark, path)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = duck_rows(path, sql, df.columns)
    assert got == want
