"""Secret scanning with fixed patterns and a battery of randomness tests.

Three patterns find credentials by their form.  The battery finds the others:
a long unbroken token is taken for a key when its characters look drawn at
random from an encoding's alphabet.  For each token the encoding is inferred
from its characters, and three tests compare it with word-like text: a
chi-squared test of how evenly the alphabet is used, a test of the runs of
digits, lower-case and upper-case letters, and the correlation of neighbouring
characters.  Their p-values are combined, and a false-discovery control over
all tokens of similar length sets which ones count.

All of it is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from care_density.llm.storage import written

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"    # what the battery looks at

KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 12          # characters of an assigned value
FALSE_DISCOVERIES = 0.01   # expected share of word-like tokens among the findings
BINS_PER_UNIT = 4          # of -log10(p), for counting tokens by p-value

# Chance that two characters of ordinary text are equal, in round figures, and
# how often neighbours in a word-like token change between digits, lower-case
# and upper-case letters.
TEXT_COINCIDENCE = 0.065
TEXT_CHANGES = 0.08


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """The sum of each number and all before it.

    Each step adds what lies 1, 2, 4, ... places back, so the time grows
    with n log n, where an array that grows number by number takes n squared."""
    def summed(own: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(2 ** k) for k in range(31)]), lambda step: step < F.size(own))
        return F.aggregate(steps, own, lambda sums, step: F.zip_with(
            sums, F.slice(F.concat(F.array_repeat(F.lit(0), step), sums), 1, F.size(sums)),
            lambda x, y: x + y))

    return with_value(numbers, summed)


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Every match as (start, end, kind, found), in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
                       lambda m, gap: F.length(gap) + F.length(m))
    located = F.zip_with(found, running_totals(sizes), lambda m, end: F.struct(
        (end - F.length(m)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m.alias("found")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")
    return F.when(text.rlike(pattern), located).otherwise(none)


def apart(tokens: Column, others: Column) -> Column:
    """The tokens that no span of ``others`` overlaps.

    A token is free when as many spans begin before its end as end by its start.
    Both are counted along one sorted list of all ends and beginnings."""
    def events(own: Column, *kinds: tuple[str, int, int, int]) -> Column:
        return F.flatten(F.transform(own, lambda s: F.array(*[F.struct(
            s[at].alias("at"), F.lit(order).alias("order"), F.lit(begun).alias("begun"),
            F.lit(ended).alias("ended")) for at, order, begun, ended in kinds])))

    # At one place, spans end before a token begins, and tokens end before spans begin.
    listed = F.array_sort(F.concat(events(tokens, ("start", 1, 0, 0), ("end", 2, 0, 0)),
                                   events(others, ("start", 3, 1, 0), ("end", 0, 0, 1))))

    def at_tokens(sorted_: Column) -> Column:
        counted = F.arrays_zip(sorted_["order"].alias("order"), running_totals(sorted_["begun"]).alias("begun"),
                               running_totals(sorted_["ended"]).alias("ended"))
        return F.filter(counted, lambda e: e["order"].isin(1, 2))

    free = with_value(with_value(listed, at_tokens), lambda seen: F.filter(
        tokens, lambda t, i: seen[2 * i + 1]["begun"] == seen[2 * i]["ended"]))
    return F.when((F.size(tokens) == 0) | (F.size(others) == 0), tokens).otherwise(free)


def normal_tail(z: Column) -> Column:
    """P(Z >= z) of the standard normal distribution, by a logistic curve."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * F.pow(z, F.lit(3)))))


def word_like_p(token: Column) -> Column:
    """How likely word-like text looks as random as ``token`` does (small for keys)."""
    def with_codes(bare: Column) -> Column:
        codes = F.transform(F.split(bare, ""), lambda c: F.ascii(c).cast("double"))
        return F.struct(bare.alias("bare"), F.length(bare).cast("double").alias("n"), codes.alias("codes"))

    def with_mean(t: Column) -> Column:
        return F.struct(t["bare"].alias("bare"), t["n"].alias("n"), t["codes"].alias("codes"),
                        (F.aggregate(t["codes"], F.lit(0.0), lambda total, x: total + x) / t["n"]).alias("mean"))

    measured = with_value(with_value(F.rtrim(token, F.lit("=")), with_codes), with_mean)
    return with_value(measured, lambda t: _word_like_p(t["bare"], t["n"], t["codes"], t["mean"]))


def _word_like_p(bare: Column, n: Column, codes: Column, mean: Column) -> Column:
    size = (F.when(bare.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), 16)
            .when(bare.rlike(r"^([A-Z2-7]+|[a-z2-7]+)$"), 32).otherwise(64).cast("double"))
    squares = F.aggregate(
        F.array_distinct(F.split(bare, "")), F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(bare, c, F.lit(""))), F.lit(2)))
    # Chi-squared distance from equal use; word-like text lies n * excess further out.
    chi = size / n * squares - n
    excess = size * F.greatest(F.lit(TEXT_COINCIDENCE), 1.5 / size) - 1
    even = ((size - 1) + (n - 1) * excess - chi) / F.sqrt(2 * (size - 1) + 4 * (n - 1) * excess)
    # Runs of one kind of character.
    runs = F.length(F.regexp_replace(bare, r"([0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+)", "."))
    changes = ((runs - 1) - (n - 1) * TEXT_CHANGES) / F.sqrt(
        (n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))
    # Neighbouring codes: letters of one case lie close together, random ones do not.
    spread = F.aggregate(codes, F.lit(0.0), lambda total, x: total + F.pow(x - mean, F.lit(2)))
    lagged = F.aggregate(
        F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                   lambda x, y: (x - mean) * (y - mean)), F.lit(0.0), lambda total, x: total + x)
    scattered = spread / n / 300 * (1 - F.abs(lagged / F.greatest(spread, F.lit(1.0)))) - 1
    combined = (even + changes + scattered * F.sqrt(n) / 2) / F.sqrt(F.lit(3.0))
    return normal_tail(combined)


def length_class(found: Column) -> Column:
    """Tokens are compared within doublings of their length."""
    return F.floor(F.log2(F.length(found).cast("double"))).cast("int")


def p_bin(p: Column) -> Column:
    return F.floor(-F.log10(F.greatest(p, F.lit(1e-30))) * BINS_PER_UNIT).cast("int")


def discovery_limits(tokens: DataFrame) -> DataFrame:
    """(_length, _limit): the lowest bin of -log10(p) that counts, per length.

    The step-up rule of Benjamini and Hochberg on binned p-values: at the limit
    the word-like tokens expected by chance are a small share of those found."""
    binned = tokens.groupBy("_length", "_bin").agg(F.count("*").alias("_n"))
    everything = Window.partitionBy("_length")
    strongest = everything.orderBy(F.col("_bin").desc())
    p_most = F.pow(F.lit(10.0), -F.col("_bin") / F.lit(float(BINS_PER_UNIT)))
    return (binned.withColumn("_found", F.sum("_n").over(strongest))
            .withColumn("_all", F.sum("_n").over(everything))
            .where(p_most * F.col("_all") <= FALSE_DISCOVERIES * F.col("_found"))
            .groupBy("_length").agg(F.min("_bin").alias("_limit")))


def find_secrets(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans): what looks like a secret in each row's whole text.

    ``spans`` holds (start, end, kind), in code points, by start and then by
    kind in the order of KINDS.  Null and empty texts have none.  Rows that
    repeat an id each give a row.  Tokens that a pattern covers are not
    reported again as random."""
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(
        spans(body, ASSIGN, "assign"),
        lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= MIN_ASSIGNED)
    base = F.concat(assigned, spans(body, ACCESS, "access"), spans(body, HEX, "hex"))
    rows = df.select(F.col(id_column).alias("_id"), base.alias("_base"),
                     spans(body, TOKEN, "random").alias("_tokens"))
    tested = F.transform(
        apart(F.col("_tokens"), F.col("_base")),
        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"),
                           length_class(t["found"]).alias("length"),
                           p_bin(word_like_p(t["found"])).alias("bin")))
    scanned = written(rows.select(
        "_id", F.transform("_base", lambda b: b.dropFields("found")).alias("_base"),
        tested.alias("_tested")))
    limits = discovery_limits(
        scanned.select(F.explode("_tested").alias("t"))
        .select(F.col("t.length").alias("_length"), F.col("t.bin").alias("_bin")))
    # Lengths double from class to class, so there are a few dozen limits at most.
    limit_of = {row["_length"]: row["_limit"] for row in limits.collect()}
    limit = F.create_map(*[F.lit(x) for pair in {-1: 0, **limit_of}.items() for x in pair])
    random = F.transform(
        F.filter("_tested", lambda t: F.coalesce(
            t["bin"] >= F.try_element_at(limit, t["length"]), F.lit(False))),
        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"),
                           F.lit("random").alias("kind")))
    order = F.array(*map(F.lit, KINDS))
    ordered = F.transform(
        F.array_sort(F.transform(F.concat("_base", random), lambda m: F.struct(
            m["start"].alias("start"), F.array_position(order, m["kind"]).alias("place"),
            m.alias("span")))), lambda m: m["span"])
    return scanned.select(F.col("_id").alias(id_column), ordered.alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans, and a digest of those
    that the fixed patterns found, to compare scans by."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def joined(spans_: Column) -> Column:
        return F.array_join(F.transform(
            spans_, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda m: m["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda m: m["kind"] != "random")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
