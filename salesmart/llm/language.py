"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
letter trigrams tells the languages whose codeword has the bit from the
others.  A text's bit margins are compared with every codeword, each bit
counting by how well it separates, and the nearest codeword is the prediction.
A text about as near to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
# Up to this many languages, the code holds every possible split of them.
EXHAUSTIVE_CODE_LANGUAGES = 6
RANDOM_CODE_BITS = 63
AMBIGUOUS_BELOW = 0.1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), dtype=np.uint32, count=0x110000)


def letter_trigrams(text: str | None) -> np.ndarray:
    """Bucket numbers of the text's trigrams over lower-case letters; runs of other characters are one gap."""
    if not text:
        return np.zeros(0, dtype=np.uint32)
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")]
    used = points != 0
    used[1:] |= points[:-1] != 0
    used[0] = True
    points = points[used]
    if not points.any():
        return np.zeros(0, dtype=np.uint32)
    mixed = (points[:-2] * np.uint32(0x9E3779B1)) ^ (points[1:-1] * np.uint32(0x85EBCA77)) ^ (points[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all rows of ``labelled`` (text, lang); each partition sends its own sums."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                grams = letter_trigrams(text)
                if len(grams):
                    sums.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))[:] += np.bincount(grams, minlength=BUCKETS)
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    part = labelled.select("text", "lang").filter("text is not null and lang is not null")
    return (part.mapInPandas(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; every column has both signs."""
    if languages < 2:
        return np.ones((languages, 1), dtype=np.float32)
    if languages <= EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << (languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        bits = np.random.default_rng(0).integers(0, 2, (languages, RANDOM_CODE_BITS))
        bits[0], bits[1] = 1, np.where(bits.sum(axis=0) == languages, 0, bits[1])
        bits[1, bits.sum(axis=0) == languages] = 0
    return (2 * bits - 1).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, their codewords, the trigram weights of each bit and each bit's usual margin."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, ambiguous).  The score tells how much nearer the best codeword is than the second."""
        grams = letter_trigrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, not self.languages and len(grams) > 0
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        if len(grams) < BUCKETS // 8:
            found = self.weights[grams].mean(axis=0)
        else:
            found = np.bincount(grams, minlength=BUCKETS).astype(np.float32) @ self.weights / len(grams)
        agreement = self.codes * np.clip(found / self.margins, -3, 3)
        losses = np.exp(-agreement) @ self.margins
        first, second = np.argsort(losses, kind="stable")[:2]
        score = float(1 - losses[first] / losses[second])
        return self.languages[first], score, score < AMBIGUOUS_BELOW


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) with a text and a language.

    Only sums per language and trigram bucket reach the driver.  Languages
    weigh alike, however many texts each has.  Without any usable row the
    model knows no language and answers ``und``.
    """
    counts = trigram_counts(labelled).toPandas()
    languages = sorted(counts["lang"].unique())
    shares = np.full((len(languages), BUCKETS), 0.5)
    rows = np.searchsorted(np.array(languages, dtype=object), counts["lang"].to_numpy(dtype=object)) if languages else []
    np.add.at(shares, (rows, counts["bucket"].to_numpy(dtype=int)), counts["n"].to_numpy(dtype=float))
    shares /= shares.sum(axis=1, keepdims=True) if languages else 1
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 1), np.float32), np.ones(1, np.float32))
    has, lacks = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = (np.log(shares.T @ (has / has.sum(axis=0))) - np.log(shares.T @ (lacks / lacks.sum(axis=0))))
    margins = ((shares @ weights) * codes).mean(axis=0)
    return LanguageModel(languages, codes, weights.astype(np.float32), np.maximum(margins, 1e-6).astype(np.float32))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score, ambiguous) of a text column.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict(text)
