"""Score the quality of texts by their nearest labelled texts.

A text's terms are the kinds of three neighbouring characters (small letter,
capital, digit, mark and so on) and words that repeat the word before, so the
score sees layout and repetition rather than topics.  Latent semantic
analysis of the labelled texts' weighted term counts gives each text a short
vector.  Every text is compared with all labelled vectors, in blocks, and its
nearest neighbours vote with their labels, weighted by similarity.

The model learns from at most ``SAMPLE`` labelled texts, picked by a hash of
their ids; that bounds the broadcast, about 1 MB, while every text is scored.
Null and empty texts have no terms and get the share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import frugal, pick
from linkprep.llm.words import word_codes

SAMPLE = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 16  # power of the similarity that a vote weighs
GOOD_SCORE = 0.3
UNKNOWN_SCORE = 0.5  # of all texts, if no label is known
CHARACTERS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,", "!?", "|", "$%&*#~^", "@:/\\", "'\"-()", "<>{}[]=;_+`"]
KIND = np.full(256, 13, np.uint16)
KIND[:128] = [next((i + 1 for i, group in enumerate(CHARACTERS) if chr(code) in group), 0) for code in range(128)]
TRIPLES = 16**3
TERMS = TRIPLES + 1


def term_shares(texts: Sequence[str | None]) -> np.ndarray:
    """The share of each term in each text; the last term is the repeated word."""
    out = np.zeros((len(texts), TERMS), np.float32)
    codes, ends = word_codes(texts)
    again = np.concatenate([[0], np.cumsum(codes[1:] == codes[:-1]), [0]])
    start = 0
    for row, text, end in zip(out, texts, ends.tolist()):
        kind = KIND[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
        if len(kind) > 2:
            row[:TRIPLES] = np.bincount((kind[:-2] << 8) + (kind[1:-1] << 4) + kind[2:], minlength=TRIPLES) / len(kind)
        if end > start:
            row[TRIPLES] = (again[end - 1] - again[start]) / (end - start)
        start = end
    return out


@dataclass
class QualityModel:
    """Term weights, the way to latent vectors, and the labelled vectors."""

    weights: np.ndarray
    latent: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vectors_of(self, shares: np.ndarray) -> np.ndarray:
        found = (np.sqrt(shares) * self.weights) @ self.latent
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """The weighted share of good labels among the nearest labelled texts."""
        if not len(self.vectors):
            return np.full(len(shares), UNKNOWN_SCORE)
        near = self.vectors_of(shares) @ self.vectors.T
        nearest = np.argpartition(-near, min(NEIGHBOURS, near.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(near, nearest, 1), 0).astype(float) ** SHARPNESS
        votes = (weight * self.labels[nearest]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)
        return np.where(shares.any(axis=1) & (weight.sum(axis=1) > 1e-12), votes, self.labels.mean())


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) marks."""
    known = pick(labels, doc_id="doc_id", quality="quality").dropna().dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = pick(docs, doc_id="doc_id", text="text").join(F.broadcast(sample), "doc_id")

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        return text.map(lambda each: term_shares([each]).tobytes())

    rows = texts.dropDuplicates(["doc_id"]).select(packed("text").alias("shares"), "quality").collect()
    if not rows:
        return QualityModel(np.zeros(TERMS), np.zeros((TERMS, 0)), np.zeros((0, 0)), np.zeros(0))
    shares = np.stack([np.frombuffer(row.shares, np.float32) for row in rows])
    weights = np.log((1 + len(rows)) / (1 + (shares > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    used = np.flatnonzero(shares.any(axis=0))
    weighted = np.sqrt(shares[:, used]) * weights[used]
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    latent = np.zeros((TERMS, min(DIMENSIONS, len(used))), np.float32)
    latent[used] = axes[:, ::-1][:, : latent.shape[1]]
    model = QualityModel(weights, latent, np.zeros((0, 0)), np.array([row.quality for row in rows], float))
    model.vectors = model.vectors_of(shares)
    return model


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The score of the column ``text``, from 0 to 1; higher for better texts."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    @frugal
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            blocks = [batch.iloc[at : at + 256] for at in range(0, len(batch), 256)]
            found = [shipped.value.scores(term_shares(block.tolist())) for block in blocks]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return score(docs[text])
