"""The lookup request log as a stream.

Repeated log rows are exact copies (same request_id and times).  The ids of all
requests met so far are stored by the day they were logged, and a batch keeps
only requests that its days do not have yet.  So a file may arrive at any time
and in any order, a repeated row counts once, and reading the log again adds
nothing.

Traffic measures are additive: each batch's counts are merged into a stored
table.  A request logged days late simply adds to the hour or day it was made.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.functions.requests import target_fields
from care_density.plans.reports import REPORTS_SQL_BASE
from care_density.plans.requests import REQUESTS_SQL_CTE, specialty_key
from care_density.session import work_root
from care_density.sources.deliveries import LOOKUP_REQUESTS
from care_density.sources.store import TableStore
from care_density.streaming import stream_id

SEEN = "request_id long, batch string, logged_day date"


def new_requests(rows: DataFrame, seen_dir: str, batch: str) -> DataFrame:
    """Parsed requests of a batch that no other batch has had, each once.

    Their ids are stored under ``seen_dir`` in a folder of the batch; a batch
    that is tried again replaces its folder and gives the same requests."""
    spark = rows.sparkSession
    once = (rows.dropDuplicates(["request_id"])
            .withColumn("logged_day", F.coalesce(utc_day("logged_at"), F.lit("1970-01-01").cast("date"))))
    # An empty append creates the folder, or leaves it as it is.
    (spark.createDataFrame([], SEEN).write.mode("append").partitionBy("batch", "logged_day")
     .parquet(seen_dir))
    days = [row[0] for row in once.select("logged_day").distinct().collect()]
    seen = (spark.read.schema(SEEN).parquet(seen_dir)
            .where((F.col("batch") != batch) & F.col("logged_day").isin(days)))
    fresh = once.join(seen.select("logged_day", "request_id"), ["logged_day", "request_id"], "left_anti")
    (fresh.select("request_id", "logged_day").write.mode("overwrite").partitionBy("logged_day")
     .parquet(f"{seen_dir}/batch={batch}"))
    ids = spark.read.schema(SEEN).parquet(seen_dir).where(F.col("batch") == batch).select("request_id")
    route, zipcode, specialty = target_fields(F.col("path"))
    return (once.join(ids, "request_id", "left_semi")
            .select("request_id", "requested_at", "logged_at", route.alias("route"),
                    zipcode.alias("zipcode"), specialty.alias("specialty")))


def _each_batch(spark: SparkSession, landing_dir: str, checkpoint_dir: str, seen_dir: str,
                apply: Callable[[DataFrame, str, int], None]) -> None:
    """Call ``apply`` with the new requests, stream id and number of each batch."""
    def run(rows: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint_dir)
        apply(new_requests(rows, seen_dir, f"{stream}-{batch_id}"), stream, batch_id)

    (spark.readStream.schema(LOOKUP_REQUESTS).parquet(landing_dir)
     .writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def answer_requests(spark: SparkSession, landing_dir: str, answer_index: DataFrame,
                    output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Answer each arrived request with a route against the static reports.

    ``answer_index`` has (route, zipcode, spec_key, rows_found) with one row
    per key that finds rows; pass a stored table, as every batch reads it.
    Each batch writes a folder of its own under ``output_dir``, so a batch that
    is tried again replaces its answers.  Returns the answers written so far."""
    def answer(requests: DataFrame, stream: str, batch_id: int) -> None:
        keyed = (requests.where(F.col("route").isNotNull())
                 .withColumn("spec_key", specialty_key(F.col("route"), F.col("specialty"))))
        (keyed.join(answer_index, ["route", "zipcode", "spec_key"], "left")
         .select("request_id", "route", "zipcode", "specialty",
                 F.coalesce("rows_found", F.lit(0)).cast("bigint").alias("rows_found"))
         .write.mode("overwrite").parquet(f"{output_dir}/batch={stream}-{batch_id}"))

    _each_batch(spark, landing_dir, checkpoint_dir, f"{output_dir.rstrip('/')}-seen", answer)
    return spark.read.parquet(output_dir).drop("batch")


def store_answer_index(spark: SparkSession, answer_index: DataFrame) -> DataFrame:
    """The index as a stored table, whose real size decides how it is joined."""
    return TableStore(spark, f"{work_root(spark)}/answers").replace(answer_index, "answer_index")


def _merge_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table: str,
                  keys: list[str], count: Callable[[DataFrame], DataFrame],
                  store: TableStore) -> DataFrame:
    def merge(requests: DataFrame, stream: str, batch_id: int) -> None:
        if store.applied(table, stream, batch_id):
            return  # merged before a restart
        fresh = count(requests)
        if store.exists(table):
            current = store.read(table)
            sums = [F.sum(c).alias(c) for c in current.columns if c not in keys]
            fresh = current.unionByName(fresh).groupBy(*keys).agg(*sums)
        store.write(fresh, table, sort_by=keys, tag=batch_id, stream=stream)

    _each_batch(spark, landing_dir, checkpoint_dir, f"{store.root}/{table}-seen", merge)
    return store.read(table)


MICROS_PER_HOUR = 3600 * 1000000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(ts: str) -> F.Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def hourly_route_traffic(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Distinct requests per (route, hour made), kept current as files arrive."""
    def count(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("route").isNotNull())
                .groupBy("route", utc_hour("requested_at").alias("hour"))
                .agg(F.count(F.lit(1)).alias("requests")))
    return _merge_counts(spark, landing_dir, checkpoint_dir, "requests_per_route_hourly",
                         ["route", "hour"], count, store or TableStore(spark))


def daily_late_share(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """Requests per day made, and those logged more than an hour late."""
    def count(batch: DataFrame) -> DataFrame:
        late = (F.unix_micros("logged_at") - F.unix_micros("requested_at")) > MICROS_PER_HOUR
        return (batch.groupBy(utc_day("requested_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late")))
    totals = _merge_counts(spark, landing_dir, checkpoint_dir, "late_request_share_daily",
                           ["day"], count, store or TableStore(spark))
    return totals.withColumn("late_share", F.col("late") / F.col("requests"))


# ------------------------------------------ the same results in plain SQL (DuckDB)
# The streamed results equal these batch statements over the whole log.

REQUEST_ANSWERS_SQL = f"""{REPORTS_SQL_BASE}, {REQUESTS_SQL_CTE}
SELECT request_id, route, zipcode, specialty, CASE route
    WHEN '1a' THEN (SELECT count(*) FROM r1 WHERE r1.zipcode = q.zipcode)
    WHEN '1b' THEN (SELECT count(*) FROM r2 WHERE r2.zipcode = q.zipcode)
    WHEN '2a' THEN (SELECT count(*) FROM r3 WHERE r3.zipcode = q.zipcode
                    AND r3.taxonomycode1 = q.specialty)
    ELSE (SELECT count(*) FROM r4 WHERE r4.zipcode = q.zipcode
          AND r4.taxonomycode1 = q.specialty) END AS rows_found
FROM parsed q WHERE route IS NOT NULL"""

HOURLY_ROUTE_TRAFFIC_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT route, date_trunc('hour', requested_at) AS hour, count(*) AS requests
FROM parsed WHERE route IS NOT NULL GROUP BY ALL"""

DAILY_LATE_SHARE_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE logged_at - requested_at > INTERVAL 1 HOUR) AS late,
       CAST(count(*) FILTER (WHERE logged_at - requested_at > INTERVAL 1 HOUR) AS DOUBLE)
         / count(*) AS late_share
FROM parsed GROUP BY 1"""
