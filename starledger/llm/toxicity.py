"""Toxic spans and scores: a linear-chain conditional random field over words.

The field labels each word toxic or clean. Its features are the word itself and its first
letters, so inflected forms of a stem share what is learned. Forward-backward marginals give
each word's chance of being toxic. They combine to a document's score, and the words above a
threshold give its offending offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.labels import held_out, training_labels
from starledger.llm.letters import letter_slices
from starledger.llm.text_arrays import RollingHash, byte_codes, mixed
from starledger.sources.tables import read_table

# One document in three is kept from training; a score from 0.7 on counts as toxic.
PARTS, HELD_OUT_PART, THRESHOLD = 3, 1, 0.7

#: Most labelled documents of each label that the field is fitted on.
SAMPLE_ROWS = 1_500

#: A marginal below this is the background of ordinary words; over a long text it would add up.
LEAST_CHANCE = 0.2

#: Numbers of leading letters that are features of a word, beside the whole word.
PREFIXES = (4, 5, 6)

_SLOTS = 1 << 20
_CODES = byte_codes()


def word_features(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(words, 1 + prefixes) hashed features; a word shorter than a prefix repeats its own."""
    codes = mixed(points.astype(np.uint64), 5)
    rolling = RollingHash(codes)
    columns = [mixed(rolling.of(starts, ends), 9)]
    columns += [np.where(ends - starts >= k, mixed(rolling.of(starts, np.minimum(starts + k, ends)), k), columns[0]) for k in PREFIXES]
    return np.column_stack([(c >> np.uint64(44)).astype(np.int32) for c in columns])


def _sweep(odds: np.ndarray, cut: np.ndarray, step: np.ndarray, width: int) -> np.ndarray:
    """Toxic : clean in the forward vector of each word, just before the word's own evidence.

    The words are cut into ``width`` equal blocks. The product of each block's transition
    matrices is found first, for all blocks together; then the vectors that enter the blocks;
    then those inside. Where ``cut`` is set all transitions are 1, so nothing is carried over.
    """
    odds, cut = odds.reshape(width, -1).T, cut.reshape(width, -1).T
    t = [[np.where(cut, 1.0, step[i, j]) for j in (0, 1)] for i in (0, 1)]
    block = np.tile(np.eye(2)[:, :, None], (1, 1, width))  # from, to, block
    for k in range(len(odds)):
        clean = block[:, 0] * t[0][0][k] + block[:, 1] * t[1][0][k]
        toxic = (block[:, 0] * t[0][1][k] + block[:, 1] * t[1][1][k]) * odds[k]
        scale = (clean + toxic).max(axis=0)
        block[:, 0], block[:, 1] = clean / scale, toxic / scale
    entering, vector = np.empty((2, width)), np.array([0.5, 0.5])
    for b in range(width):
        entering[:, b] = vector
        vector = vector @ block[:, :, b]
        vector = vector / vector.sum()
    clean, toxic = entering
    out = np.empty(odds.shape)
    for k in range(len(odds)):
        to_clean = clean * t[0][0][k] + toxic * t[1][0][k]
        to_toxic = clean * t[0][1][k] + toxic * t[1][1][k]
        out[k] = to_toxic / to_clean
        toxic = to_toxic * odds[k]
        clean, toxic = to_clean / (to_clean + toxic), toxic / (to_clean + toxic)
    return out.T.ravel()


def forward_backward(evidence: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odds of toxic from each word itself, from the words before it and from those after it.

    ``evidence``: each word's log-odds. ``first``: whether it begins a text. ``step``: 2x2
    transition factors (clean, toxic). The product of the three is the odds of the marginal.
    """
    n = len(evidence)
    width = max(1, int(np.sqrt(n)))
    odds = np.ones(width * -(-n // width))
    odds[:n] = np.exp(np.clip(evidence, -30, 30))
    cut = np.ones(len(odds), bool)
    cut[:n] = first
    before = _sweep(odds, cut, step, width)
    # Read backwards, a word is cut from the next one where that begins a text.
    after = _sweep(odds[::-1], np.append(cut[1:], True)[::-1], step.T, width)[::-1]
    return odds[:n], before[:n], after[:n]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray   # per hashed feature: what it adds to a word's log-odds of toxic
    bias: float
    step: np.ndarray      # 2x2 transition factors between clean and toxic words

    def word_chances(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(features):
            return np.zeros(0)
        own, before, after = forward_backward(self.bias + self.weights[features].sum(axis=1), first, self.step)
        odds = own * before * after
        return odds / (1 + odds)


def _begins(owner: np.ndarray) -> np.ndarray:
    return np.append(True, owner[1:] != owner[:-1]) if len(owner) else np.zeros(0, bool)


def document_scores(chance: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """The chance that a text has at least one toxic word; words under ``LEAST_CHANCE`` don't add up."""
    with np.errstate(divide="ignore"):
        clean = np.bincount(owner, np.where(chance >= LEAST_CHANCE, np.log1p(-chance), 0), rows)
    return 1 - np.exp(clean)


def label_words(features: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label single words from documents' labels: 1 for words that mark toxic documents.

    A feature can mark them if nearly all documents with it are toxic, and more of them than
    chance allows among this many features. Each toxic document takes the most telling of its
    features and is then set aside, which lets rarer features explain the rest, until nothing
    more is found. Words that merely repeat in copies of one toxic document are so passed over.
    """
    keys = np.unique(owner[:, None].astype(np.int64) * _SLOTS + features)
    doc, slot = keys // _SLOTS, keys % _SLOTS
    chance_level = np.log(max(2, len(np.unique(slot))))
    clean = np.bincount(slot[~toxic[doc]], minlength=_SLOTS)
    doc, slot = doc[toxic[doc]], slot[toxic[doc]]
    marks = np.zeros(_SLOTS, bool)
    while len(doc):
        hits = np.bincount(slot, minlength=_SLOTS)
        share = len(np.unique(doc)) / (len(np.unique(doc)) + (~toxic).sum() + 1)
        purity = hits / np.maximum(hits + clean, 1)
        surprise = hits * np.log(np.maximum(purity, 1e-9) / share)
        surprise[(purity < 0.95) | (hits < 3) | (surprise < chance_level)] = 0
        top = np.zeros(len(toxic))
        np.maximum.at(top, doc, surprise[slot])
        chosen = (surprise[slot] > 0) & (surprise[slot] == top[doc])
        if not chosen.any():
            break
        marks[slot[chosen]] = True
        explained = np.zeros(len(toxic), bool)
        explained[doc[marks[slot]]] = True
        doc, slot = doc[~explained[doc]], slot[~explained[doc]]
    return (marks[features].any(axis=1) & toxic[owner]).astype(float)


def fit_field(features: np.ndarray, owner: np.ndarray, y: np.ndarray, rounds: int = 12, rate: float = 0.5,
              l2: float = 1.0) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and transitions that make the word labels likely, by AdaGrad on all words."""
    first = _begins(owner)
    inner = ~first[1:]
    share = (y.sum() + 0.5) / (len(y) + 1)
    slots, features = np.unique(features, return_inverse=True)
    features = features.reshape(len(y), -1)
    weights, bias, log_step = np.zeros(len(slots)), float(np.log(share / (1 - share))), np.zeros((2, 2))
    seen, seen_step = np.full(len(slots), 1e-8), np.full((2, 2), 1e-8)
    flat = features.ravel()
    pairs = np.bincount((y[:-1] * 2 + y[1:]).astype(int)[inner], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        own, before, after = forward_backward(bias + weights[features].sum(axis=1), first, np.exp(log_step))
        p = own * before * after / (1 + own * before * after)
        gradient = np.bincount(flat, np.repeat(y - p, features.shape[1]), len(slots)) - l2 * weights
        seen += gradient**2
        weights += rate * gradient / np.sqrt(seen)
        left, right = (own * before)[:-1][inner], (own * after)[1:][inner]
        joint = np.array([[np.ones(len(left)), right], [left, left * right]]) * np.exp(log_step)[:, :, None]
        gradient = pairs - (joint / joint.sum(axis=(0, 1))).sum(axis=2) - l2 * log_step
        seen_step += gradient**2
        log_step += 0.1 * gradient / np.sqrt(seen_step)
    table = np.zeros(_SLOTS, np.float32)
    table[slots] = weights
    return table, bias, np.exp(log_step)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the texts of at most ``sample_rows`` labelled documents of each label.

    The held-out part is never read. Without labels of both kinds no text counts as toxic.
    """
    chosen = training_labels(labels, "toxic", PARTS, HELD_OUT_PART, sample_rows)
    # At most 2 * sample_rows ids and labels: a fixed bound, so the texts need no shuffle.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", kind="stable")
    toxic = sample["label"].to_numpy() == 1
    features, owner, base = [np.zeros((0, 1 + len(PREFIXES)), np.int32)], [np.zeros(0, np.int64)], 0
    for points, offsets, starts, ends, text in letter_slices(pa.array(sample["text"], pa.string())):
        features.append(word_features(points, starts, ends))
        owner.append(text + base)
        base += len(offsets) - 1
    features, owner = np.concatenate(features), np.concatenate(owner)
    if not len(owner) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(_SLOTS, np.float32), -10.0, np.ones((2, 2)))
    return ToxicityModel(*fit_field(features, owner, label_words(features, owner, toxic)))


def tag_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", span_threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_spans``: the offending words of each whole text.

    A span has ``start`` and ``end`` as offsets in code points, and the word's ``chance``. Null
    and empty texts have no span and the score of a clean text. Columns of these names are
    replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "toxic_spans")]
    at = kept.index(text_col)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("chance", T.DoubleType())])
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for points, offsets, starts, ends, owner in letter_slices(batch.column(at)):
                rows = len(offsets) - 1
                chance = model.word_chances(word_features(points, starts, ends), _begins(owner))
                score = document_scores(chance, owner, rows)
                hit = np.flatnonzero(chance >= span_threshold)
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts[hit] - offsets[owner[hit]]), pa.array(ends[hit] - offsets[owner[hit]]), pa.array(chance[hit])],
                    ["start", "end", "chance"])
                counts = np.concatenate([[0], np.cumsum(np.bincount(owner[hit], minlength=rows))])
                part = batch.slice(done, rows)
                done += rows
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)],
                    [*kept, "score", "toxic_spans"])

    return docs.select(*kept).mapInArrow(tag, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with its toxicity score, the toxic words found, and whether it was held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    return tag_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), PARTS, HELD_OUT_PART).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")
