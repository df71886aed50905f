"""Deliveries that arrive in a landing folder.

A delivery is one file, or a folder of part files that is moved into place
when it is complete.  Deliveries are applied in order of arrival, those of one
moment by name: each is read by position, cleaned by the load rules and upserted
by key, a later delivery's row replacing an earlier one.  A run applies
all that has arrived with one write of the table, which stays readable.

Progress is kept by stream and batch number.  A new landing folder with a new
checkpoint is another stream, so its deliveries are applied whatever was applied
before; replaying old deliveries in order gives the same table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from care_density import schemas
from care_density.operators.keyed import upsert
from care_density.plans.loads import clean_hospitals, clean_providers
from care_density.plans.reports import doctors_by_zip
from care_density.plans.updates import UPDATE_SQL_BASE, UPSERT_PROVIDERS_SQL
from care_density.sources.deliveries import read_layout
from care_density.sources.store import TableStore
from care_density.streaming import stream_id


FILES = "path string, modificationTime timestamp, length long, content binary"


def arrived_deliveries(files: DataFrame, landing_dir: str) -> list[list[str]]:
    """The files (path, modificationTime) of a batch by delivery, in order.

    Only file names reach the driver."""
    # Paths come with their file system in front, the landing folder perhaps without it.
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", landing_dir).rstrip("/")
    above = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?" if folder.startswith("/") else "^.*?/"
    name = F.regexp_extract("path", rf"{above}\Q{folder}\E/+([^/]+)", 1)
    rows = (files.groupBy(name.alias("name"))
            .agg(F.max("modificationTime").alias("arrived"), F.sort_array(F.collect_set("path")).alias("paths"))
            .orderBy("arrived", "name").collect())
    return [row["paths"] for row in rows]


def _apply_deliveries(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                      layout: T.StructType, table: str,
                      clean: Callable[[DataFrame], DataFrame],
                      after: Callable[[TableStore, str, int], None] | None,
                      store: TableStore) -> None:
    key = schemas.KEYS[table]

    def apply(files: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint_dir)
        if not store.applied(table, stream, batch_id):
            merged = store.read(table) if store.exists(table) else None
            for paths in arrived_deliveries(files, landing_dir):
                cleaned = clean(read_layout(spark, paths, layout))
                merged = upsert(merged, cleaned, key) if merged is not None else cleaned
            store.write(merged, table, sort_by=key, tag=batch_id, stream=stream)
        # Its own progress: a run may have stopped between the two writes.
        if after is not None:
            after(store, stream, batch_id)

    # The stream carries file names only; the content is read by position above.
    query = (spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.{parquet,csv}").load(landing_dir)
             .select("path", "modificationTime")
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def load_provider_deliveries(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """Apply every provider delivery that has arrived in ``landing_dir`` and not
    yet been applied; return the stored provider table."""
    store = store or TableStore(spark)
    _apply_deliveries(spark, landing_dir, checkpoint_dir, schemas.PROVIDERS_RAW, "providers",
                      clean_providers, None, store)
    return store.read("providers")


def write_totals(store: TableStore, stream: str, batch_id: int) -> None:
    """Bring the totals up to the stored hospitals, unless they are."""
    if not store.applied("doctor_totals", stream, batch_id):
        store.write(doctors_by_zip(store.read("hospitals")), "doctor_totals", sort_by=["zipcode"],
                    tag=batch_id, stream=stream)


def track_doctor_totals(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Apply arrived hospital deliveries and keep per-ZIP hospital and doctor
    totals of the stored hospital table current; return the totals.

    Totals are recomputed from the stored table after each batch, so a
    hospital that moves leaves its old ZIP and a ZIP whose hospitals all
    left has no row."""
    store = store or TableStore(spark)
    _apply_deliveries(spark, landing_dir, checkpoint_dir, schemas.HOSPITALS_RAW, "hospitals",
                      clean_hospitals, write_totals, store)
    return store.read("doctor_totals")


# ------------------------------------------ the same results in plain SQL (DuckDB)
# After both deliveries the stream must equal the batch upsert of them.

PROVIDER_DELIVERIES_SQL = UPSERT_PROVIDERS_SQL
DOCTOR_TOTALS_SQL = f"""{UPDATE_SQL_BASE}
SELECT zipcode, count(*) AS numberofhospitals, CAST(sum(numberofdoctors) AS BIGINT) AS numberofdoctors
FROM hospitals_after WHERE zipcode IS NOT NULL GROUP BY zipcode"""
