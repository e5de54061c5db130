"""Document quality by attention over passages.

A document is a bag of passages of which only the whole has a label.  Every
passage is encoded; learned gated attention decides how much each one counts,
and the weighted sum is scored.  Features describe form (letter case,
punctuation, repetition, word lengths), so they carry over between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import split_words, word_hashes

PASSAGE_WORDS = 64
HIDDEN = 16
STEPS = 400
LEARNING_RATE = 0.02
DECAY = 1e-4
# Documents from which a model learns at most; the smallest hashes of their ids are taken.
TRAINING_DOCUMENTS = 3000
# A document of more passages is learned from so many, spread over its text; scores always use all.
TRAINING_PASSAGES = 200

# Kinds of byte, counted per passage.
_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\r", ".", ",",
           "!?", "|", "#$%&*@~^", "'\"", "()[]{}<>", "-_=+/\\:;`")
_KIND = np.full(256, len(_GROUPS), dtype=np.int64)
for _number, _group in enumerate(_GROUPS):
    _KIND[list(_group.encode())] = _number
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
FEATURES = len(_GROUPS) + 1 + 5


def passage_features(text: str | None) -> np.ndarray:
    """One row of numbers per passage of 64 words; a text without words is one passage."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if len(data) == 0:
        return np.zeros((1, FEATURES), dtype=np.float32)
    inside = _IS_WORD[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    begins = starts[::PASSAGE_WORDS].copy() if len(starts) else np.zeros(1, dtype=np.int64)
    begins[0] = 0
    lengths = np.diff(np.append(begins, len(data)))
    passage = np.repeat(np.arange(len(begins)), lengths)
    kinds = len(_GROUPS) + 1
    shares = np.bincount(passage * kinds + _KIND[data], minlength=len(begins) * kinds).reshape(-1, kinds) / lengths[:, None]
    words = word_hashes(split_words(text))
    of = np.arange(len(words)) // PASSAGE_WORDS
    counts = np.maximum(np.bincount(of, minlength=len(begins)), 1)
    keys = np.unique((of.astype(np.uint64) << np.uint64(44)) | (words >> np.uint64(20)))
    different = np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=len(begins))
    everywhere = len(np.unique(words)) / max(len(words), 1)
    more = np.stack([different / counts, lengths / counts / 10, counts / PASSAGE_WORDS,
                     np.full(len(begins), everywhere), np.full(len(begins), np.log1p(len(words)) / 10)], axis=1)
    return np.concatenate([shares * 4, more], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Means and deviations of the features, and the learned arrays."""

    center: np.ndarray
    spread: np.ndarray
    arrays: dict[str, np.ndarray]

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for better documents."""
        return float(self.score_bags(passage_features(text), np.zeros(1, dtype=np.int64))[0])

    def score_bags(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _forward(self.arrays, (passages - self.center) / self.spread, starts)["score"]


def _forward(a: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    code = np.tanh(x @ a["encode"] + a["encode_0"])
    look, gate = np.tanh(code @ a["look"]), _sigmoid(code @ a["gate"])
    weight = (look * gate) @ a["attend"]
    weight = np.exp(weight - np.maximum.reduceat(weight, starts)[bag])
    weight /= np.add.reduceat(weight, starts)[bag]
    whole = np.add.reduceat(code * weight[:, None], starts)
    return {"bag": bag, "code": code, "look": look, "gate": gate, "weight": weight, "whole": whole,
            "score": _sigmoid(whole @ a["judge"] + a["judge_0"])}


def _gradients(a: dict, x: np.ndarray, f: dict, labels: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
    error = (f["score"] - labels) * share
    d_whole = error[:, None] * a["judge"]
    of_passage = d_whole[f["bag"]]
    d_code = of_passage * f["weight"][:, None]
    gain = (of_passage * (f["code"] - f["whole"][f["bag"]])).sum(axis=1) * f["weight"]
    d_gated = gain[:, None] * a["attend"]
    d_look = d_gated * f["gate"] * (1 - f["look"] ** 2)
    d_gate = d_gated * f["look"] * f["gate"] * (1 - f["gate"])
    d_code = (d_code + d_look @ a["look"].T + d_gate @ a["gate"].T) * (1 - f["code"] ** 2)
    return {"encode": x.T @ d_code, "encode_0": d_code.sum(axis=0), "look": f["code"].T @ d_look,
            "gate": f["code"].T @ d_gate, "attend": (f["look"] * f["gate"]).T @ gain,
            "judge": f["whole"].T @ error, "judge_0": error.sum()}


def train_quality_model(bags: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Learn from bags of passage features and their labels (0 or 1), both labels weighing alike."""
    random = np.random.default_rng(0)
    width = bags[0].shape[1] if bags else FEATURES
    arrays = {"encode": random.normal(0, width ** -0.5, (width, HIDDEN)), "encode_0": np.zeros(HIDDEN),
              "look": random.normal(0, HIDDEN ** -0.5, (HIDDEN, HIDDEN)),
              "gate": random.normal(0, HIDDEN ** -0.5, (HIDDEN, HIDDEN)),
              "attend": random.normal(0, HIDDEN ** -0.5, HIDDEN), "judge": np.zeros(HIDDEN), "judge_0": np.zeros(())}
    if not bags:
        return QualityModel(np.zeros(width), np.ones(width), arrays)
    passages = np.concatenate(bags).astype(np.float64)
    starts = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
    center, spread = passages.mean(axis=0), passages.std(axis=0) + 1e-3
    x = (passages - center) / spread
    good = labels.mean()
    share = np.where(labels == 1, 0.5 / max(good, 1e-9), 0.5 / max(1 - good, 1e-9)) / len(labels)
    first = {k: np.zeros_like(v) for k, v in arrays.items()}
    second = {k: np.zeros_like(v) for k, v in arrays.items()}
    for step in range(1, STEPS + 1):
        for k, slope in _gradients(arrays, x, _forward(arrays, x, starts), labels, share).items():
            slope = slope + DECAY * arrays[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            arrays[k] = arrays[k] - LEARNING_RATE * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(center, spread, arrays)


def training_labels(labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``documents`` rows of (doc_id, quality) labelled 0 or 1, those whose ids have the smallest hashes.

    Chosen before their texts are read, so that no other text is moved.
    """
    usable = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    return usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents)


def evenly_spaced(passages: np.ndarray, most: int = TRAINING_PASSAGES) -> np.ndarray:
    """At most ``most`` of a text's passages, spread from its first to its last."""
    return passages if len(passages) <= most else passages[np.linspace(0, len(passages) - 1, most).astype(int)]


def fit_quality_model(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from ``labelled`` (doc_id, text, quality).

    At most ``documents`` rows are used, those whose ids have the smallest
    hashes; only features of at most ``TRAINING_PASSAGES`` passages of each
    reach the driver.  Rows without a label of 0 or 1 are left out.  Without any row the model scores 0.5.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["passages"] = [evenly_spaced(passage_features(t)).tobytes() for t in batch["text"]]
            yield batch[["position", "quality", "passages"]]

    usable = labelled.filter("quality in (0, 1)").select(
        F.xxhash64("doc_id").alias("position"), "text", F.col("quality").cast("int").alias("quality"))
    found = (usable.mapInPandas(encode, "position long, quality int, passages binary")
             .orderBy("position", "quality", "passages").limit(documents).toPandas())
    bags = [np.frombuffer(p, dtype=np.float32).reshape(-1, FEATURES) for p in found["passages"]]
    return train_quality_model(bags, found["quality"].to_numpy(dtype=float))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Score of a text column from 0 to 1; null and empty texts are scored as an empty passage."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score) if len(texts) else pd.Series(dtype=float)

    return score(text)
