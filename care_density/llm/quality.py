"""Text quality from bytes: a small convolutional network in numpy.

Learned filters slide over the UTF-8 bytes of the whole text, cut into
overlapping chunks so that no place is missed at an edge.  Each filter keeps
its strongest answer in a chunk (max-pooling); the means and maxima over the
chunks are combined into one probability.  The network is trained on a bounded
sample of labelled texts where the job is submitted and scores every text on
the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 6            # bytes under a filter
STRIDE = 2           # bytes between places
CHUNK = 256          # bytes that a chunk adds; it also sees WIDTH - STRIDE bytes of the next
FILTERS = 32
CHANNELS = 4         # learned numbers that stand for a byte
SAMPLE_TEXTS = 4000  # labelled texts to learn from, at most
GROUP_CHUNKS = 4096  # chunks scored at once
POOLED_CHUNKS = 512  # chunks whose answers at all places are in memory at once
ACCEPTED = 0.3       # texts from this probability on are good

SEES = CHUNK + WIDTH - STRIDE


def chunks_of(text: str) -> np.ndarray:
    """The bytes of each chunk, filled up with zeros; one chunk for an empty text."""
    data = text.encode()
    count = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - STRIDE, np.uint8)
    padded[:len(data)] = np.frombuffer(data, np.uint8)
    return sliding_window_view(padded, SEES)[::CHUNK]


class ByteNetwork:
    """Byte channels -> filters -> max over a chunk -> mean and max over chunks -> logit."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "channels": rng.normal(0, 1, (256, CHANNELS)),
            "filters": rng.normal(0, (WIDTH * CHANNELS) ** -0.5, (WIDTH * CHANNELS, FILTERS)),
            "offsets": np.zeros(FILTERS),
            "output": rng.normal(0, 0.1, 2 * FILTERS + 1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """(chunk and place, bytes under the filter x channels)."""
        seen = self.weights["channels"][chunks].reshape(len(chunks), -1)
        places = sliding_window_view(seen, WIDTH * CHANNELS, axis=1)[:, ::STRIDE * CHANNELS]
        return places.reshape(-1, WIDTH * CHANNELS)

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk, and the place where it was."""
        highest = np.empty((len(chunks), FILTERS), np.float32)
        places = np.empty((len(chunks), FILTERS), np.int64)
        for at in range(0, len(chunks), POOLED_CHUNKS):
            own = slice(at, at + POOLED_CHUNKS)
            answers = self.windows(chunks[own]) @ self.weights["filters"]
            answers = answers.reshape(len(chunks[own]), -1, FILTERS)
            highest[own], places[own] = answers.max(axis=1), answers.argmax(axis=1)
        return np.maximum(highest + self.weights["offsets"], 0), places

    def probabilities(self, texts: Iterable[str]) -> Iterator[float]:
        """One probability per text, over all its chunks, in groups of bounded size."""
        output = self.weights["output"]
        waiting, owners, sums, tops, counts = [], [], {}, {}, {}

        def flush() -> None:
            pooled = self.pooled(np.concatenate(waiting))[0]
            starts = np.cumsum([0, *map(len, waiting)])[:-1]
            totals = np.add.reduceat(pooled, starts)
            highest = np.maximum.reduceat(pooled, starts)
            for owner, chunks, total, high in zip(owners, waiting, totals, highest):
                sums[owner] = sums.get(owner, 0) + total
                tops[owner] = np.maximum(tops.get(owner, 0), high)
                counts[owner] = counts.get(owner, 0) + len(chunks)
            waiting.clear()
            owners.clear()

        size = number = 0
        for number, text in enumerate(texts, 1):
            chunks = chunks_of(text)
            for at in range(0, len(chunks), GROUP_CHUNKS):
                waiting.append(chunks[at:at + GROUP_CHUNKS])
                owners.append(number)
                size += len(waiting[-1])
                if size >= GROUP_CHUNKS:
                    flush()
                    size = 0
        if waiting:
            flush()
        for owner in range(1, number + 1):
            features = np.concatenate([sums[owner] / counts[owner], tops[owner], [1]])
            yield float(1 / (1 + np.exp(-np.clip(features @ output, -30, 30))))

    def fit(self, samples: list[np.ndarray], labels: np.ndarray, epochs: int = 14,
            batch: int = 32, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Adam on the logistic loss, with both labels weighing the same."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99)
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, epochs * -(-len(samples) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(samples))
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                step += 1
                gradients = self.gradients([samples[i] for i in own], labels[own], importance[own])
                pace = rate * (1 - step / (steps + 1))
                for k, g in gradients.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] -= (pace * first[k] / (1 - 0.9 ** step)
                                        / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                                        ).astype(np.float32)
        return self

    def gradients(self, samples: list[np.ndarray], labels: np.ndarray,
                  importance: np.ndarray) -> dict[str, np.ndarray]:
        chunks = np.concatenate(samples)
        sizes = np.array([len(s) for s in samples])
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(samples)), sizes)
        pooled, place = self.pooled(chunks)
        tops = np.maximum.reduceat(pooled, starts)
        features = np.hstack([np.add.reduceat(pooled, starts) / sizes[:, None], tops,
                              np.ones((len(samples), 1), np.float32)])
        guess = 1 / (1 + np.exp(-np.clip(features @ self.weights["output"], -30, 30)))
        error = ((guess - labels) * importance / len(samples)).astype(np.float32)
        back = error[:, None] * self.weights["output"]
        at_chunk = (back[owner, :FILTERS] / sizes[owner, None]
                    + back[owner, FILTERS:-1] * (pooled == tops[owner])) * (pooled > 0)
        # Only the place of the strongest answer passes the error on.
        under = chunks[np.arange(len(chunks))[:, None, None],
                       place[:, :, None] * STRIDE + np.arange(WIDTH)]   # chunk, filter, byte
        seen = self.weights["channels"][under].reshape(len(chunks), FILTERS, -1)
        filters = np.einsum("cf,cfw->wf", at_chunk, seen)
        to_bytes = (at_chunk[:, :, None] * self.weights["filters"].T).reshape(-1, CHANNELS)
        channels = np.stack([np.bincount(under.ravel(), to_bytes[:, k], 256)
                             for k in range(CHANNELS)], axis=1)
        return {"channels": channels, "filters": filters, "offsets": at_chunk.sum(axis=0),
                "output": features.T @ error}


def held_out(id_column: str) -> Column:
    """A fixed fifth of the ids, never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def train(df: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
          text: str = "text", texts: int = SAMPLE_TEXTS) -> ByteNetwork:
    """A network learned from ``texts`` labelled rows at most, picked by a hash
    of their id.  Held-out ids, null ids and null labels are not learned from;
    without both labels in the sample it answers about one half for all texts."""
    sample = (labels.where(F.col(label).isNotNull() & ~held_out(id_column))
              .groupBy(F.col(id_column).alias("_id")).agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(texts))

    def all_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [chunks_of(value.as_py() or "").tobytes() for value in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(kept, pa.binary())],
                                             ["id", "label", "chunks"])

    rows = (df.join(F.broadcast(sample), F.col(id_column) == F.col("_id"))   # ``texts`` rows at most
            .select(F.col("_id").cast("string").alias("id"), F.col("_label").cast("double").alias("label"),
                    F.col(text).alias("text"))
            .mapInArrow(all_chunks, "id string, label double, chunks binary").collect())
    rows.sort(key=lambda row: (row["id"], row["chunks"]))
    network = ByteNetwork()
    targets = np.array([row["label"] for row in rows])
    if len(set(targets)) < 2:
        network.weights["output"][:] = 0
        return network
    return network.fit([np.frombuffer(row["chunks"], np.uint8).reshape(-1, SEES) for row in rows],
                       targets)


def with_quality(df: DataFrame, network: ByteNetwork, text: str = "text",
                 into: str = "score") -> DataFrame:
    """``df`` with the probability that each whole text is good, as ``into``
    (replaced if it exists).  Null texts are scored as empty ones."""
    shared = df.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(x.as_py() or "" for x in texts), pa.float64())

    return df.withColumn(into, score(F.col(text)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document as the labels mark it, and whether the
    document was held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    network = train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return with_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
