"""Removal of lines that many sites share.

Every line hash gets a HyperLogLog sketch of the sites it occurs on; partial
sketches merge by aggregation, so a line on a third of all documents leaves a
task as one sketch.  Where the estimate is near the threshold, the distinct
sites are counted exactly.  Lines at or above the threshold are boilerplate
and go from all documents but the first that has them, so no text is lost to
the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.llm.storage import written

SKETCH_LOG_SIZE = 9                                  # 512 registers; a few dozen sites are listed as they are
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_LOG_SIZE / 2)   # three standard errors


def line_hash(line: Column) -> Column:
    """A hash of the line without white space at its ends; null for a blank line."""
    bare = F.trim(line, F.lit(" \t\v\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(df: DataFrame, min_sites: int, site: str, id_column: str,
                 text: str) -> DataFrame:
    """(_line, _home): hashes of the lines on ``min_sites`` sites or more, and
    the smallest id of a document that has the line."""
    hashes = F.array_distinct(F.transform(F.split(text, "\n"), line_hash))
    lines = (df.select(F.col(site).alias("_site"), F.col(id_column).alias("_id"),
                       F.explode(hashes).alias("_line"))
             .where("_line is not null and _site is not null"))
    sketched = written(
        lines.groupBy("_line")
        .agg(F.hll_sketch_agg(F.col("_site").cast("string"), F.lit(SKETCH_LOG_SIZE)).alias("_sites"),
             F.min("_id").alias("_home"))
        .select("_line", "_home", F.hll_sketch_estimate("_sites").alias("_estimate"))
        .where(F.col("_estimate") >= min_sites * (1 - SKETCH_ERROR)))
    near = sketched.where(F.col("_estimate") <= min_sites * (1 + SKETCH_ERROR))
    exact = (lines.join(near.select("_line"), "_line", "left_semi")
             .groupBy("_line").agg(F.count_distinct("_site").alias("_exact")))
    return (sketched.join(exact, "_line", "left")
            .where(F.coalesce("_exact", "_estimate") >= min_sites).select("_line", "_home"))


def remove_shared_lines(df: DataFrame, min_sites: int = 10, site: str = "source",
                        id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the lines that ``min_sites`` or more sites share.

    The document with the smallest id keeps the line.  A document made of such
    lines alone stays as it is, as there is nothing to tell template from
    content.  Blank lines, null and empty texts stay; rows without a site are
    cleaned but count for no line.  Rows that repeat an id are cleaned alike."""
    shared = written(shared_lines(df, min_sites, site, id_column, text))
    hashes = F.array_distinct(F.transform(F.split(text, "\n"), line_hash))
    to_drop = (df.select(F.col(id_column).alias("_id"), F.explode(hashes).alias("_line"))
               .join(shared, "_line").where(~F.col("_id").eqNullSafe(F.col("_home")))
               .groupBy("_id").agg(F.collect_set("_line").alias("_drop")))
    kept = F.filter(F.split(text, "\n"),
                    lambda line: ~F.coalesce(F.array_contains("_drop", line_hash(line)), F.lit(False)))
    cleaned = F.array_join(kept, "\n")
    own = F.when(F.col("_drop").isNull() | ~F.coalesce(cleaned.rlike(r"\S"), F.lit(False)),
                 F.col(text)).otherwise(cleaned)
    return (df.join(to_drop, F.col(id_column).eqNullSafe(F.col("_id")), "left")
            .select(*[own.alias(c) if c == text else F.col(c) for c in df.columns]))


def documents_without_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without the lines that ten or more sources share."""
    return remove_shared_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
