"""Keep the four stored ZIP reports current by correcting what changed.

A correction batch touches few ZIP codes, so the reports are not computed anew:
each report row depends on the rows of its own ZIP only.  The ZIPs that a batch
can affect are those of its rows before and after it.  Their report rows are
computed from the corrected tables and compared with the stored ones, and
only ZIPs that differ are replaced.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density import schemas
from care_density.operators.keyed import upsert
from care_density.operators.parts import hashed_part, read_parts, replace_keys, write_parts
from care_density.plans.reports import (pop_doctor_ratio, pop_doctor_ratio_hospital, taxonomy_count,
                                        taxonomy_count_hospital)
from care_density.plans.updates import UPDATE_SQL_BASE, loaded_and_batch
from care_density.session import work_root

REPORTS = {"pop_doctor_ratio": schemas.POP_DOCTOR_RATIO,
           "pop_doctor_ratio_hospital": schemas.POP_DOCTOR_RATIO_HOSPITAL,
           "taxonomy_count": schemas.TAXONOMY_COUNT,
           "taxonomy_count_hospital": schemas.TAXONOMY_COUNT_HOSPITAL}
TABLES = {"census": schemas.CENSUS, "hospitals": schemas.HOSPITALS, "providers": schemas.PROVIDERS}
ZIP_COLUMN = {"census": "zipcode", "hospitals": "zipcode", "providers": schemas.POSTAL}


def reports(census: DataFrame, hospitals: DataFrame, providers: DataFrame) -> dict[str, DataFrame]:
    """The four reports.  Two of them need the specialty counts, which are written down for both."""
    counts = taxonomy_count(census, providers).checkpoint()
    return {"pop_doctor_ratio": pop_doctor_ratio(census, hospitals),
            "pop_doctor_ratio_hospital": pop_doctor_ratio_hospital(census, hospitals),
            "taxonomy_count": counts,
            "taxonomy_count_hospital": taxonomy_count_hospital(census, hospitals, providers, counts)}


class StoredReports:
    """The three keyed tables and the four reports under one folder.

    ``parts`` is the number of parts of each table and report.  A correction
    rewrites those that hold its keys; large tables deserve more of them."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = 16):
        self.spark, self.folder, self.parts = spark, folder.rstrip("/"), parts

    def table(self, name: str) -> DataFrame:
        return read_parts(self.spark, f"{self.folder}/{name}", TABLES[name], schemas.KEYS[name])

    def report(self, name: str) -> DataFrame:
        return read_parts(self.spark, f"{self.folder}/{name}", REPORTS[name], ["zipcode"])

    def create(self, tables: dict[str, DataFrame]) -> None:
        """Store the first loads and their reports."""
        work_root(self.spark)
        for name, rows in tables.items():
            write_parts(rows, f"{self.folder}/{name}", hashed_part(schemas.KEYS[name][0], self.parts))
        for name, rows in reports(*(self.table(table) for table in TABLES)).items():
            write_parts(rows, f"{self.folder}/{name}", hashed_part("zipcode", self.parts))

    def touched_zips(self, batches: dict[str, DataFrame]) -> DataFrame:
        """ZIPs of all rows in the batches, and of the stored rows that these replace."""
        def zips(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(F.col(ZIP_COLUMN[name]).alias("zipcode"))

        found = []
        for name, batch in batches.items():
            key = schemas.KEYS[name]
            found += [zips(batch, name), zips(self.table(name).join(batch.select(key), key, "left_semi"), name)]
        return reduce(DataFrame.union, found).dropna().distinct()

    def apply(self, batches: dict[str, DataFrame]) -> DataFrame:
        """Apply cleaned correction batches to the tables and bring the reports up to date.

        Returns a row for each report and ZIP that changed: report, zipcode,
        rows_before, rows_after.  The tables are replaced last, because the
        touched ZIPs are found with them; so a run that stops can be
        repeated with the same batches and leaves nothing out."""
        work_root(self.spark)
        batches = {name: batch.checkpoint() for name, batch in batches.items()}
        changes = self._refresh(self.touched_zips(batches).checkpoint(), batches)
        for name, batch in batches.items():
            key = schemas.KEYS[name]
            replace_keys(self.spark, f"{self.folder}/{name}", batch.select(key), batch,
                         hashed_part(key[0], self.parts))
        return changes

    def _refresh(self, zips: DataFrame, batches: dict[str, DataFrame]) -> DataFrame:
        """Compute the reports of ``zips`` over the corrected tables and replace those that differ."""
        tables = {}
        for name in TABLES:
            rows = self.table(name)
            if name in batches:
                rows = upsert(rows, batches[name], schemas.KEYS[name])
            own = zips.withColumnRenamed("zipcode", ZIP_COLUMN[name])
            tables[name] = rows.join(own, ZIP_COLUMN[name], "left_semi")
        changes = []
        # There are about 100,000 ZIP codes at any size of the tables.  So lists of them are broadcast,
        # and the reports, which have many rows for each, aren't shuffled to meet them.
        for name, rows in reports(**tables).items():
            after = rows if name == "taxonomy_count" else rows.checkpoint()
            before = self.report(name).join(F.broadcast(zips), "zipcode", "left_semi")
            changed = changed_zips(before, after).checkpoint()
            keys = F.broadcast(changed.select("zipcode"))
            replace_keys(self.spark, f"{self.folder}/{name}", keys, after.join(keys, "zipcode", "left_semi"),
                         hashed_part("zipcode", self.parts))
            changes.append(changed.select(F.lit(name).alias("report"), "*"))
        return reduce(DataFrame.unionByName, changes)


def changed_zips(before: DataFrame, after: DataFrame) -> DataFrame:
    """ZIPs whose rows differ between two versions of a report, with their numbers
    of rows.  Nulls equal each other."""
    columns = before.columns
    both = (before.withColumn("_before", F.lit(1)).withColumn("_after", F.lit(0))
            .unionByName(after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))))
    same = both.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    return (same.groupBy("zipcode").agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
        F.bool_or(F.col("_before") != F.col("_after")).alias("_changed"))
        .where("_changed").drop("_changed"))


def refresh_changed_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the first loads with their reports, apply the three correction
    batches, and tell which ZIP codes changed in which report."""
    stored = StoredReports(spark, f"{work_root(spark)}/reports/{uuid.uuid4().hex}")
    loads = {name: loaded_and_batch(spark, source_dir, name) for name in TABLES}
    stored.create({name: first for name, (first, _) in loads.items()})
    return stored.apply({name: batch for name, (_, batch) in loads.items()})


# ------------------------------------------ the same result in plain SQL (DuckDB)

_CHANGED_SQL = """
SELECT '{name}' AS report, zipcode, sum(b) AS rows_before, sum(a) AS rows_after
FROM (SELECT * EXCLUDE (b, a), sum(b) AS b, sum(a) AS a FROM (
        SELECT *, 1 AS b, 0 AS a FROM {table} UNION ALL SELECT *, 0, 1 FROM after_{table})
      GROUP BY ALL)
GROUP BY zipcode HAVING bool_or(b <> a)"""
_VERSIONS = {"pop_doctor_ratio": "r1", "pop_doctor_ratio_hospital": "r2", "taxonomy_count": "r3",
             "taxonomy_count_hospital": "r4"}
REFRESH_CHANGED_ZIPS_SQL = f"""{UPDATE_SQL_BASE}
SELECT report, zipcode, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after
FROM ({" UNION ALL ".join(_CHANGED_SQL.format(name=n, table=t) for n, t in _VERSIONS.items())})"""
