"""Chat formatting: recover who speaks in a transcript, then render the turns.

The lines of a transcript are the observations of a hidden Markov model whose
states are the roles.  A given role or a speaker marker at the start of a line
("User:", "### Assistant") settles that line; the others are judged by line
features and by which role tends to follow which, both counted over all rows
with a given role.  The Viterbi path gives every line its role, and
neighbouring lines of one role become a turn in the canonical form.

A long conversation is decoded in blocks of turns, each with some turns of
context on either side, so no conversation has to fit one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Names that transcripts give the roles, in markers and in role columns.
NAMES = {"system": "system", "user": "user", "human": "user", "question": "user", "q": "user",
         "customer": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant",
         "gpt": "assistant", "model": "assistant", "answer": "assistant", "a": "assistant"}
MARKER = r"(?i)^\s*(?:#{1,4}\s*|\*\*|\[|<\|?)?(" + "|".join(NAMES) + r")(?:\*\*:|:\*\*|\|?>|\]:?|:)\s*"
HEADING = r"(?i)^\s*#{2,4}\s*(" + "|".join(NAMES) + r")\s*$"

BLOCK_TURNS = 64     # turns decoded together
CONTEXT_TURNS = 8    # turns of the neighbouring blocks that are looked at, too
FEATURES = 24


def role_named(name: Column) -> Column:
    """The role that a name stands for; null for other names."""
    table = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    return F.try_element_at(table, F.lower(F.trim(name)))


def line_feature(line: Column, place: Column) -> Column:
    """A number below FEATURES: first line or not, form of the line, its length."""
    form = (F.when(line.rlike(r"\?\s*$"), 1).when(line.rlike(r"^\s*([-*•]|\d+[.)])\s|^\s*```|^    "), 2)
            .otherwise(0))
    size = F.length(line)
    length = F.when(size < 40, 0).when(size < 120, 1).when(size < 400, 2).otherwise(3)
    return (F.when(place == 0, 12).otherwise(0) + form * 4 + length).cast("int")


def model(rows: DataFrame) -> tuple[list, list]:
    """Log-probabilities from rows with a given role: of a role after a role
    (from one turn to the next), and of each line feature in a role."""
    known = rows.where("_role is not null")
    turns = known.select("_conv", "_turn", "_role").distinct()
    later = turns.select("_conv", (F.col("_turn") - 1).alias("_turn"), F.col("_role").alias("_next"))
    steps = {(r["_role"], r["_next"]): r["n"] for r in
             turns.join(later, ["_conv", "_turn"]).groupBy("_role", "_next")
             .agg(F.count("*").alias("n")).collect()}
    seen = {(r["_role"], r["f"]): r["n"] for r in
            known.select("_role", F.explode("_features").alias("f")).groupBy("_role", "f")
            .agg(F.count("*").alias("n")).collect()}

    def logs(counts: dict, keys: Iterable) -> list[list[float]]:
        table = [[counts.get((role, key), 0) + 0.5 for key in keys] for role in ROLES]
        return [[math.log(x / sum(row)) for x in row] for row in table]

    return logs(steps, ROLES), logs(seen, range(FEATURES))


def viterbi(lines: list[tuple[bool, str | None, int]], follows: list, shows: list) -> list[str]:
    """The most likely role of each line of (opens a row, settled role, feature)."""
    stay, change = math.log(0.97), math.log(0.015)   # from line to line within a row
    scores, back = [0.0] * len(ROLES), []
    for number, (opens, settled, feature) in enumerate(lines):
        new, came = [], []
        for state, role in enumerate(ROLES):
            ways = [scores[s] + (0.0 if not number else follows[s][state] if opens
                                 else stay if s == state else change) for s in range(len(ROLES))]
            best = max(range(len(ROLES)), key=ways.__getitem__)
            came.append(best)
            new.append(ways[best] + (shows[state][feature] if settled in (None, role) else -1e9))
        scores = new
        back.append(came)
    path, state = [], max(range(len(ROLES)), key=scores.__getitem__) if lines else 0
    for came in reversed(back):
        path.append(ROLES[state])
        state = came[state]
    return path[::-1]


def render(role: str, text: str) -> str:
    return f"<|{role}|>\n{text}\n<|end|>"


def parse_transcripts(df: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row per recovered turn: conversation, turn, part, role, text, rendered.

    A row that holds several speakers gives several parts, numbered from 0.
    Speaker markers are taken off the text.  Null and empty texts give one
    empty part.  Role names are read in any case; unknown ones count as
    missing.  Rows that repeat a turn are read one after another; a null turn
    comes before all others, and null conversations form one conversation."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    marked = F.transform(lines, lambda line: role_named(F.coalesce(
        F.nullif(F.regexp_extract(line, MARKER, 1), F.lit("")), F.regexp_extract(line, HEADING, 1))))
    bare = F.transform(lines, lambda line: F.regexp_replace(
        F.regexp_replace(line, HEADING, ""), MARKER, ""))
    rows = df.select(
        F.col(conversation).alias("_conv"), F.col(turn).cast("long").alias("_turn"),
        role_named(F.col(role)).alias("_role"), bare.alias("_lines"), marked.alias("_marks"),
        F.transform(lines, line_feature).alias("_features"))
    follows, shows = model(rows)
    block = F.floor(F.coalesce("_turn", F.lit(-1)) / BLOCK_TURNS)
    place = F.pmod(F.coalesce("_turn", F.lit(-1)), F.lit(BLOCK_TURNS))
    blocks = F.when(place < CONTEXT_TURNS, F.array(block, block - 1)).when(
        place >= BLOCK_TURNS - CONTEXT_TURNS, F.array(block, block + 1)).otherwise(F.array(block))
    dealt = (rows.withColumn("_own", block).withColumn("_block", F.explode(blocks))
             .repartition("_conv", "_block")
             .sortWithinPartitions("_conv", "_block", "_turn", "_role", "_lines"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in batch.to_pylist())
        out = []
        for (conv, number), group in groupby(found, lambda row: (row["_conv"], row["_block"])):
            group = list(group)
            seen = []
            for row in group:
                # A given role holds for the row until a marker names another one.
                for i, (mark, feature) in enumerate(zip(row["_marks"], row["_features"])):
                    given = row["_role"] if not any(row["_marks"][:i]) else None
                    seen.append((i == 0, mark or given, feature))
            roles = iter(viterbi(seen, follows, shows))
            for row in group:
                own = [(next(roles), line) for line in row["_lines"]]
                if row["_own"] != number:
                    continue
                for part, (who, said) in enumerate(groupby(own, lambda x: x[0])):
                    words = "\n".join(line for _, line in said).strip()
                    out.append((conv, row["_turn"], part, who, words, render(who, words)))
            if len(out) > 5000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    kind = dict(df.dtypes)[conversation]
    names = ["conv", "turn", "part", "role", "text", "rendered"]

    def batch_of(rows_: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows_))
        types = [None, pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
        if kind == "bigint":
            types[0] = pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    decoded = dealt.mapInArrow(
        decode, f"conv {kind}, turn long, part int, role string, text string, rendered string")
    return decoded.withColumnsRenamed({"conv": conversation, "turn": turn})


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation as canonical turns."""
    return parse_transcripts(spark.read.parquet(f"{source_dir}/conversations.parquet"))
