"""Toxicity scores from how well two compression dictionaries explain a text.

One zstandard dictionary is trained on windows typical of toxic texts, one on windows of
ordinary texts. A window that needs clearly fewer bytes with the toxic dictionary than with
the ordinary one is evidence of toxicity, also for inflected or joined forms that training
never saw. A window is one word with its borders: longer ones hide an insult in the noise of
its neighbours. A short word leaves little to save, so each byte is spelled as four: then a
match in a dictionary, which always costs about the same, stands out against literals.
A logistic curve fitted to labelled texts turns a text's strongest and total evidence into
a calibrated score, so that 0.5 is the threshold.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from churnlens.llm.frames import table
from churnlens.llm.words import BLOCK_BYTES, NOT_SPACE, TextBlock, text_blocks

#: At most this many labelled texts, chosen by a hash of their id, train the model. Both classes keep
#: their shares, so that a score of 0.5 means the same however many labels there are.
TRAINING_TEXTS = 16_000
DICTIONARY_BYTES = 65_536
#: A window is typical of toxic texts if at least this many have it, and at this many times the ordinary rate.
TOXIC_TEXTS = 5
TOXIC_LIFT = 4.0
#: Savings from which a window counts as strong evidence.
STRONG_BYTES = 8

_SPELLING = np.random.default_rng(7).integers(0, 256, (256, 4), dtype=np.uint8)


def spell(word: bytes) -> bytes:
    return _SPELLING[np.frombuffer(b" " + word + b" ", dtype=np.uint8)].tobytes()


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def __post_init__(self):
        self._compress = None

    def __getstate__(self):
        return self.__dict__ | {"_compress": None}

    def evidence(self, window: bytes) -> int:
        """Bytes saved by the toxic dictionary over the ordinary one."""
        if self._compress is None:
            self._compress = [
                zstandard.ZstdCompressor(level=12, dict_data=zstandard.ZstdCompressionDict(d, zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False,
                                         write_dict_id=False).compress for d in (self.ordinary, self.toxic)]
        window = spell(window)
        return len(self._compress[0](window)) - len(self._compress[1](window))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text the strongest evidence, the sum of strong evidence and its share of the words."""
        parts = [np.zeros((0, 3))]
        for block in text_blocks(texts, 4 * BLOCK_BYTES):
            block = block.lower()
            windows, which, first = distinct_words(block)
            gain = np.array([self.evidence(w) for w in windows], dtype=np.float64)[which] if windows else np.zeros(0)
            text = np.repeat(np.arange(len(block)), np.diff(first))
            most = np.zeros(len(block))
            np.maximum.at(most, text, gain)
            strong = np.bincount(text, np.where(gain >= STRONG_BYTES, gain, 0), minlength=len(block))
            parts.append(np.column_stack([most, np.log1p(strong), strong / np.maximum(np.diff(first), 1)]))
        return np.concatenate(parts)

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.features(texts) @ np.array(self.weights[1:]) + self.weights[0]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def distinct_words(block: TextBlock) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of a block, for each word which of them it is, and each text's first word."""
    starts, ends, first = block.spans(NOT_SPACE)
    _, at, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
    data = block.data.tobytes()
    return [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], which, first


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train both dictionaries and the calibration on labelled texts. Without both classes every score is the toxic share."""
    labels = np.array(toxic, dtype=np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    counts = (Counter(), Counter())
    for block in text_blocks(pa.array(texts, pa.string())):
        lower = block.lower()
        words, which, first = distinct_words(lower)
        for i in range(len(block)):
            counts[toxic[block.first_row + i]].update(words[w] for w in set(which[first[i]:first[i + 1]].tolist()))
    n_ordinary, n_toxic = max(len(labels) - labels.sum(), 1), max(labels.sum(), 1)
    chosen = {w: n for w, n in counts[1].items()
              if n >= TOXIC_TEXTS and (n / n_toxic) > TOXIC_LIFT * (counts[0][w] + 1) / n_ordinary}
    rest = {w: n for w, n in counts[0].items() if n > 1 and w not in chosen}
    if not chosen or not rest:
        return ToxicityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    model = ToxicityModel(train_dictionary(rest), train_dictionary(chosen), (0.0, 0.0, 0.0, 0.0))
    return ToxicityModel(model.ordinary, model.toxic, calibrate(model.features(pa.array(texts, pa.string())), labels))


def train_dictionary(windows: dict[bytes, int]) -> bytes:
    """A dictionary of the windows, the most frequent last, where references to them are shortest."""
    ranked = sorted(windows, key=lambda w: (windows[w], w))
    content, size = [], 0
    while ranked and size < DICTIONARY_BYTES:
        content.append(spell(ranked.pop()))
        size += len(content[-1])
    return b"".join(reversed(content))


def calibrate(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small ridge penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * features.shape[1])
    for _ in range(30):
        p = sigmoid(x @ w)
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - labels) + ridge @ w)
    return tuple(float(v) for v in w)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on at most ``most`` texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    rows = [(r.text, r.toxic) for r in docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").toLocalIterator()]
    return fit([text for text, _ in rows], [toxic for _, toxic in rows])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every whole document; labels of held-out documents are never seen. Null and empty texts score alike."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = train(docs, labels)
    score = F.arrow_udf(model.score, T.DoubleType())
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
