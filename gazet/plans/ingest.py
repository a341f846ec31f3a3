"""Jobs that route, read, check and load registry archive files.

Loading is staged as the registry needs it: dictionaries and entities first,
then the hierarchy (whose paths refer to them), then search documents. Each
table is a ``BatchTable``: a batch is committed once, with the list of files
it holds, so a stopped load can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazet.operators import ingest as I
from gazet.operators.documents import search_documents
from gazet.schemas import ALL_TARGETS, DICTIONARIES, FIRST_STAGE, SEARCH_COLUMNS, SEARCH_SCHEMA, TABLES
from gazet.session import scratch_folder
from gazet.sources.archive import child_elements, folder_records, outside_comments, routed_files, scanned_records
from gazet.sources.store import BatchTable, staged
from gazet.sources.tables import Registry, read_registry_files

QUARANTINE_SCHEMA = "path string, target string, record_id string, rec_no bigint, reasons array<string>, attrs map<string,string>"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_registry_files(spark, folder)


# --- reading ---------------------------------------------------------------

def file_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The registry table each archive file loads, judged by its path."""
    return routed_files(_files(spark, folder)).select("path", "target", "tag")


def xml_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every routed file as raw string attributes."""
    return scanned_records(_files(spark, folder)).select("path", "target", "attrs")


def xml_children_job(spark: SparkSession, folder: str, exclude=()) -> DataFrame:
    """Attributes of the child elements inside records, per child tag, in document order."""
    recs = scanned_records(_files(spark, folder), with_children=True)
    kids = recs.select("path", "rec_no", F.try_element_at("attrs", F.lit("ID")).alias("record_id"),
                       F.posexplode(child_elements(F.col("element"))).alias("k", "c"))
    kids = kids.where(F.size("c.attrs") > 0)
    if exclude:
        kids = kids.where(~F.col("c.tag").isin(list(exclude)))
    out = kids.groupBy("path", "rec_no", "record_id", F.col("c.tag").alias("child_tag")).agg(
        F.array_sort(F.collect_list(F.struct("k", F.col("c.attrs").alias("attrs"))),
                     lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)).alias("_l"))
    return out.select("path", "record_id", "child_tag",
                      F.transform("_l", lambda x: x["attrs"]).alias("children"))


def normalize_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw attribute names of each routed kind and the column each maps to."""
    recs = scanned_records(_files(spark, folder))
    names = recs.select("target", F.explode(F.map_keys("attrs")).alias("attribute")).distinct()
    col = I.column_name(F.col("attribute"))
    known = None
    for name, table in TABLES.items():
        cond = (F.col("target") == name) & col.isin(table.names)
        known = cond if known is None else known | cond
    return names.select("target", "attribute", col.alias("column"), known.alias("known"))


def decode_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """The PATH attribute of hierarchy records as an ordered array of ids."""
    recs = scanned_records(_files(spark, folder)).where(F.col("target") == "item_adm")
    raw = F.try_element_at("attrs", F.lit("PATH"))
    return recs.where(raw.isNotNull()).select(
        "path", F.try_element_at("attrs", F.lit("ID")).alias("record_id"),
        raw.alias("path_text"), I.decode_path(raw).alias("path_ids"))


def conform_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared column of every record cast to its type, failures marked."""
    return I.conform_rows(I.checked_records(_files(spark, folder)))


def validate_records_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Records that cannot be loaded, with every reason, kept as a quarantine table below ``out``."""
    rejects = RegistryStore(spark, out or scratch_folder(spark, "rejects")).quarantine()
    rejects.append(I.quarantine(I.checked_records(_files(spark, folder))), "check")
    return rejects.read().select("path", "target", "record_id", "reasons")


def region_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive and region: files loaded and rejected, records loaded, rejected, and withheld with a rejected file."""
    files = _files(spark, folder)
    steps = F.split("path", "/")
    good = F.col("rejected") == 0
    total = lambda value: F.sum(value).cast("bigint")
    return (
        I.file_status(I.checked_records(files), files)
        .groupBy(steps[0].alias("archive"), F.when(F.size(steps) > 2, steps[1]).alias("region"))
        .agg(total(F.when(good, 1).otherwise(0)).alias("files_loaded"), total(F.when(good, 0).otherwise(1)).alias("files_rejected"),
             total(F.when(good, F.col("records")).otherwise(0)).alias("records_loaded"), total("rejected").alias("records_rejected"),
             total(F.when(good, 0).otherwise(F.col("records") - F.col("rejected"))).alias("records_withheld"))
    )


def file_row_cap_job(spark: SparkSession, folder: str, cap: int = -1) -> DataFrame:
    """Trial read keeping at most ``cap`` records of each file (-1: all)."""
    recs = scanned_records(_files(spark, folder))
    if cap >= 0:
        recs = recs.where(F.col("rec_no") < cap)
    return recs.select("path", "target", "attrs")


def valid_typed_rows(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The typed rows of the folder's valid archive files for each table; the files are parsed once."""
    valid = I.valid_records(staged_records(_files(spark, folder)))
    return {t: I.typed_rows(valid, t) for t in ALL_TARGETS}


def updated_registry(spark: SparkSession, folder: str) -> Registry:
    """The folder's registry with every valid archive file appended."""
    base = Registry.from_folder(spark, folder)
    return Registry(**{t: base.table(t).unionByName(rows) for t, rows in valid_typed_rows(spark, folder).items()})


# --- typed loads -------------------------------------------------------------

def staged_records(files: DataFrame) -> DataFrame:
    """The checked records of ``files``, parsed once and kept by target table."""
    return staged(I.checked_records(files), "checked-records", "target")


def _loaded(spark: SparkSession, folder: str, targets: tuple[str, ...], out: str | None) -> "RegistryStore":
    """Append the valid files of ``targets`` to their tables below ``out``, rejects to its quarantine."""
    store = RegistryStore(spark, out or scratch_folder(spark, "registry-tables"))
    load_stage(store, staged_records(_files(spark, folder)), targets, "load", _Budget(None))
    return store


def load_dictionaries_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the valid files of the five type dictionaries to their tables; returns the tables' rows as one."""
    store = _loaded(spark, folder, tuple(DICTIONARIES), out)
    found = None
    for target in DICTIONARIES:
        rows = store.table(target).read()
        level = F.col("level") if "level" in rows.columns else F.lit(None).cast("int")
        code = F.col("code") if "code" in rows.columns else F.lit(None).cast("string")
        part = rows.select(F.lit(target).alias("target"), "id_", "name", "shortname", "desc_",
                           level.alias("level"), code.alias("code"), "updatedate", "startdate", "enddate", "isactive")
        found = part if found is None else found.unionByName(part)
    return found


def load_objects_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the valid address-object files to the object table; returns the table."""
    return _loaded(spark, folder, ("object",), out).table("object").read()


def load_houses_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the valid house files to the house table; returns the table."""
    return _loaded(spark, folder, ("house",), out).table("house").read()


def load_apartments_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the valid apartment files to the apartment table; returns the table."""
    return _loaded(spark, folder, ("apartment",), out).table("apartment").read()


def load_rooms_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the valid room files to the room table; returns the table."""
    return _loaded(spark, folder, ("room",), out).table("room").read()


def load_hierarchy_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load dictionaries and entities, then append the valid hierarchy files to the table kept by region; returns it."""
    store = RegistryStore(spark, out or scratch_folder(spark, "registry-tables"))
    checked = staged_records(_files(spark, folder))
    load_stage(store, checked, FIRST_STAGE, "load", _Budget(None))
    load_stage(store, checked, ("item_adm",), "load", _Budget(None))
    return store.table("item_adm").read().select(*TABLES["item_adm"].names)


def load_folder(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the archive files below the folder ``root`` into the registry tables below ``out``; one row per loaded record.

    Files of any size are read in splits. A file with an invalid record is left out whole and
    its rejects are kept. Hierarchy files are loaded after all others, as their paths refer to those.
    """
    store = RegistryStore(spark, out or scratch_folder(spark, "registry-tables"))
    checked = outside_comments(staged(I.with_reasons(folder_records(spark, root)), "checked-records", "target"))
    load_stage(store, checked, FIRST_STAGE, "load", _Budget(None))
    load_stage(store, checked, ("item_adm",), "load", _Budget(None))
    valid, found = I.valid_records(checked), None
    for target in ALL_TARGETS:
        table = TABLES[target].names
        value = next((c for c in ("name", "housenum", "number") if c in table), None)
        rows = I.typed_rows(valid, target, F.col("path").alias("file"))
        part = rows.select(F.col("file").alias("path"), F.lit(target).alias("target"), "id_", (F.col("objectid") if "objectid" in table else F.lit(None).cast("bigint")).alias("objectid"),
                           (F.col(value) if value else F.lit(None).cast("string")).alias("value"), "updatedate", "isactive")
        found = part if found is None else found.unionByName(part)
    return found


# --- staged, restartable loading -----------------------------------------------

class Interrupted(RuntimeError):
    """Raised when a load is stopped on purpose (to exercise restarts)."""


class RegistryStore:
    """The typed tables of a load, the quarantine and the search tables, all batch-committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, target: str) -> BatchTable:
        t = TABLES[target]
        return BatchTable(self.spark, f"{self.root}/{target}", t.schema,
                          ["regioncode"] if target == "item_adm" else None)

    def quarantine(self) -> BatchTable:
        from pyspark.sql.types import _parse_datatype_string

        return BatchTable(self.spark, f"{self.root}/_quarantine", _parse_datatype_string(QUARANTINE_SCHEMA))

    def search(self, which: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/search_{which}", SEARCH_SCHEMA,
                          ["regioncode"] if which == "by_region" else None)

    def registry(self, base: Registry | None = None) -> Registry:
        tables = {}
        for target in ALL_TARGETS:
            written = self.table(target).read()
            if base is not None:
                written = base.table(target).unionByName(written.select(*base.table(target).columns))
            tables[target] = written
        return Registry(**tables)


def checked_once(store: RegistryStore, files: DataFrame, batch: str) -> DataFrame:
    """The checked records of ``files``, parsed the first time that ``batch`` runs and read again after a restart."""
    checked = I.checked_records(files)
    table = BatchTable(store.spark, f"{store.root}/_checked", checked.schema, ["target"])
    table.append(checked, batch)
    return table.read([batch])


class _Budget:
    """Counts commits and stops the load after ``stop_after`` of them."""

    def __init__(self, stop_after: int | None):
        self.left = stop_after

    def spend(self):
        if self.left is None:
            return
        if self.left <= 0:
            raise Interrupted("load stopped")
        self.left -= 1


def _append_targets(store: RegistryStore, checked: DataFrame, targets, batch: str, budget: _Budget) -> None:
    for target in targets:
        table = store.table(target)
        if table.is_committed(batch):
            continue
        fresh = I.valid_records(checked.where(F.col("target") == target)).join(table.loaded_files(), "path", "left_anti")
        budget.spend()
        table.append(I.typed_rows(fresh, target), batch, fresh.select("path").distinct())


def load_stage(store: RegistryStore, checked: DataFrame, targets, batch: str, budget: _Budget) -> None:
    _append_targets(store, checked, targets, batch, budget)
    q = store.quarantine()
    qbatch = f"{batch}-{'-'.join(sorted(set(targets)))}"
    stage_rejects = I.quarantine(checked.where(F.col("target").isin(list(targets))))
    if not q.is_committed(qbatch):
        budget.spend()
        q.append(stage_rejects, qbatch)


def registry_load(spark: SparkSession, files: DataFrame, out: str, stop_after: int | None = None,
                  batch: str = "load") -> DataFrame:
    """Staged load of an archive into ``out``; returns one summary row per target.

    Stage 1 loads dictionaries and entities; stage 2 starts only after every
    stage-1 table is committed and loads the hierarchy, then the search
    documents built from the stage-1 tables. Already committed batches are
    skipped, so calling again after a stop finishes the load without repeating
    or losing a file.
    """
    store = RegistryStore(spark, out)
    budget = _Budget(stop_after)
    checked = checked_once(store, files, batch)
    load_stage(store, checked, FIRST_STAGE, batch, budget)
    load_stage(store, checked, ("item_adm",), batch, budget)
    by_region, flat = store.search("by_region"), store.search("flat")
    if not by_region.is_committed(batch):
        budget.spend()
        by_region.append(search_documents(store.registry()), batch)
    if not flat.is_committed(batch):
        budget.spend()
        flat.append(by_region.read([batch]).select(*SEARCH_COLUMNS), batch)
    status = I.file_status(checked, files)
    summary = status.groupBy("target").agg(
        F.sum(F.when(F.col("rejected") == 0, 1).otherwise(0)).cast("bigint").alias("files_loaded"),
        F.sum(F.when(F.col("rejected") > 0, 1).otherwise(0)).cast("bigint").alias("files_rejected"),
        F.sum(F.when(F.col("rejected") == 0, F.col("records")).otherwise(0)).cast("bigint").alias("rows_loaded"),
        F.sum("rejected").cast("bigint").alias("records_rejected"),
    )
    targets = spark.createDataFrame([(t,) for t in ALL_TARGETS], "target string")
    per_target = targets.join(summary, "target", "left").na.fill(0)
    docs = store.search("flat").read().count()
    search_row = spark.createDataFrame([("search", 0, 0, docs, 0)],
                                       "target string, files_loaded bigint, files_rejected bigint, "
                                       "rows_loaded bigint, records_rejected bigint")
    return per_target.unionByName(search_row)


def registry_load_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole staged load of the archive files into a fresh store."""
    out = out or scratch_folder(spark, "registry-load")
    return registry_load(spark, _files(spark, folder), out)


def load_restart_job(spark: SparkSession, folder: str, out: str | None = None, stops=(2, 5, 9)) -> DataFrame:
    """Staged load stopped after a few commits several times, then finished.

    The result equals one uninterrupted load: committed batches are skipped
    on each restart and an interrupted write stays invisible.
    """
    out = out or scratch_folder(spark, "registry-load")
    files = _files(spark, folder)
    for stop in stops:
        try:
            registry_load(spark, files, out, stop_after=stop)
        except Interrupted:
            pass
    return registry_load(spark, files, out).select(
        "target", "files_loaded", "files_rejected", "rows_loaded", "records_rejected")


def append_sink_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The houses table plus every valid new house file, each file appended once and wholly."""
    out = out or scratch_folder(spark, "append-sink")
    reg = Registry.from_folder(spark, folder)
    store = RegistryStore(spark, out)
    checked = staged_records(_files(spark, folder))
    _append_targets(store, checked, ("house",), "deliveries", _Budget(None))
    # Delivering the same files again appends nothing: their paths are recorded.
    _append_targets(store, checked, ("house",), "deliveries-again", _Budget(None))
    return reg.house.unionByName(store.table("house").read())


def family_union_job(spark: SparkSession, folder: str) -> DataFrame:
    """All type dictionaries as one table on their shared columns."""
    reg = Registry.from_folder(spark, folder)
    shared = ["id_", "name", "shortname", "desc_", "updatedate", "startdate", "enddate", "isactive"]
    out = None
    for target in DICTIONARIES:
        part = reg.table(target).select(F.lit(TABLES[target].stored).alias("family"), *shared)
        out = part if out is None else out.unionByName(part)
    return out


# The dictionary union in plain SQL (DuckDB dialect), used by the test suite.
FAMILY_UNION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS family, id_, name, shortname, desc_, updatedate, startdate, enddate, isactive FROM {t}"
    for t in ("addr_object_types", "apartment_types", "house_types", "room_types", "param_types")
)
