"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings it to its share of the
mix.  A hash of the document and a seed gives a uniform number, the inverse of
the Poisson distribution with that mean gives the document's count, and the
document is repeated so many times.  The draw depends on the document alone:
it needs no pass over the corpus in order, and a task that runs again draws
the same counts.  Copies are then dealt to random partitions in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.llm.storage import written


def uniform(seed: int, *columns: str) -> Column:
    """A number in (0, 1) that depends on the columns and the seed."""
    return ((F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5)
            / float(1 << 52))


def poisson_table(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... to far beyond the mean."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    log_terms = F.aggregate(
        F.sequence(F.lit(1), last), F.array(-mean),
        lambda logs, k: F.concat(logs, F.array(F.element_at(logs, -1) + F.log(mean / k))))
    return F.aggregate(
        log_terms, F.array().cast("array<double>"),
        lambda sums, x: F.concat(sums, F.array(
            F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + F.exp(x))))


def repetition_rates(df: DataFrame, source: str, weights: dict[str, float] | None,
                     total: int | None) -> DataFrame:
    """(_source, _rate): the mean count of a document of each source.

    Without ``weights`` a source weighs the square root of its size, which
    lifts small sources over large ones.  ``total`` is the expected number of
    rows (as many as ``df`` has, if None)."""
    sizes = df.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_n"))
    if weights is None:
        weighed = sizes.withColumn("_weight", F.sqrt("_n"))
    else:
        given = df.sparkSession.createDataFrame(list(weights.items()), "_key string, _weight double")
        weighed = (sizes.join(given, F.col("_source").cast("string").eqNullSafe(F.col("_key")), "left")
                   .select("_source", "_n", F.coalesce("_weight", F.lit(0.0)).alias("_weight")))
    sums = weighed.agg(F.sum("_weight").alias("weights"), F.sum("_n").alias("rows")).first()
    per_weight = (total if total is not None else sums["rows"] or 0) / (sums["weights"] or 1)
    return weighed.where("_weight > 0").select(
        "_source", (F.col("_weight") * per_weight / F.col("_n")).alias("_rate"))


def mix(df: DataFrame, weights: dict[str, float] | None = None, total: int | None = None,
        source: str = "source", id_column: str = "doc_id", seed: int = 0,
        copy_column: str | None = "copy") -> DataFrame:
    """``df`` with each row repeated by its Poisson count, in random order.

    ``copy_column`` numbers the copies from 1 (None leaves it out; a column of
    that name is replaced).  Sources missing from ``weights`` weigh nothing;
    null is a source of its own, without a weight when weights are given.
    Rows that repeat an id are repeated alike."""
    # Written first, the one row of each source shows its real size, so that Spark can
    # send it to the documents rather than shuffle them by source.
    rates = written(repetition_rates(df, source, weights, total).withColumn(
        "_table", poisson_table(F.col("_rate"))).drop("_rate"))
    draw = uniform(seed, id_column)
    counted = (df.join(rates, F.col(source).eqNullSafe(F.col("_source")))
               .withColumn("_count", F.size(F.filter("_table", lambda p: p < draw))))
    copies = (counted.where("_count > 0")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_count")))))
    order = F.xxhash64(F.lit(seed + 1), id_column, "_copy")
    shuffled = copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
    columns = [F.col(c) for c in df.columns if c != copy_column]
    return shuffled.select(*columns, *([F.col("_copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents mixed so that a source's share follows the root of its size."""
    return mix(spark.read.parquet(f"{source_dir}/documents.parquet"))
