"""Repeated strings, centroid clusters and spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from starledger.llm import centroids, repeated_strings, spelling_variants
from starledger.llm.suffix_groups import suffix_arrays


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeiklmnorstué", k=rng.randint(2, 9))) for _ in range(n)]


# ------------------------------------------------------------------------------------------ suffix arrays

def test_suffix_arrays_match_plain_sorting():
    rng = random.Random(1)
    for _ in range(200):
        texts = [[rng.randint(1, letters) for _ in range(rng.randint(0, 40))] + [0] for letters in rng.choices(range(1, 5), k=rng.randint(1, 6))]
        expected, start = [], 0
        for text in texts:
            expected += [start + i for i in sorted(range(len(text)), key=lambda i: text[i:])]
            start += len(text)
        assert suffix_arrays(np.array(sum(texts, [])), [len(t) for t in texts]).tolist() == expected


# ---------------------------------------------------------------------------------------- repeated strings

def string_rows() -> list[tuple]:
    """Copies, a passage between many different neighbours, periodic, null, empty, short and very long texts, and repeated rows."""
    passage, base = " ".join(words(25, 3)), " ".join(words(150, 1))
    texts = [None, "", "short", base, base, base[:400] + "X" + base[401:], "é" * 300, "ab" * 150, " ".join(words(30_000, 2)), base[100:250]]
    texts += [f"{' '.join(words(12, 100 + i))} {passage} {' '.join(words(12, 200 + i))}" for i in range(30)]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    rows += [rows[3], (97, "another text for an id that is there already"), (None, base), (None, None)]
    return [(*r, "x", "x", "x") for r in rows]


def expected_strings(rows: list[tuple], window: int) -> dict:
    """By id, for rows whose id occurs once."""
    seen, out = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if (found := data[i:i + window]) in seen:
                gone[i:i + window] = True
            seen.add(found)
        spans = sum(1 for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("most_segments", [repeated_strings.MOST_SEGMENTS, 3], ids=["suffix arrays", "large groups by window"])
def test_repeated_strings_match_brute_force(spark, monkeypatch, most_segments):
    monkeypatch.setattr(repeated_strings, "MOST_SEGMENTS", most_segments)
    rows = string_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans string, key string, start string").repartition(4)
    got = repeated_strings.remove_repeated_strings(docs)
    assert got.columns == ["doc_id", "text", "key", "start", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    got = got.collect()
    assert len(got) == len(rows)
    found = {(r.doc_id, r.text): (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got}
    for doc_id, want in expected_strings([r for r in rows if r[0] != 97], 100).items():
        assert next(v for (i, _), v in found.items() if i == doc_id) == want
    # A row without an id comes after all others, so its copy goes.
    assert found[None, rows[3][1]][3] == b""


def test_repeated_strings_of_no_documents(spark):
    assert repeated_strings.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ----------------------------------------------------------------------------------------------- centroids

def plain_clusters(ids: list[int], vectors: np.ndarray, k: int, rounds: int) -> dict:
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    centers = vectors[order]
    for n in range(rounds + 1):
        apart = ((vectors[:, None] - centers[None]) ** 2).sum(2)
        cluster = apart.argmin(1)
        if n < rounds:
            centers = np.array([vectors[cluster == j].sum(0) // (cluster == j).sum() if (cluster == j).any() else c for j, c in enumerate(centers)])
    return {i: (int(c), int(d)) for i, c, d in zip(ids, cluster, apart.min(1), strict=True)}, centers


@pytest.mark.parametrize("spread", [40, 1], ids=["spread out", "many ties"])
def test_clusters_match_all_distances(spark, spread):
    rng = np.random.default_rng(4)
    vectors = (rng.integers(-spread, spread + 1, (600, 5)) + 30 * rng.integers(0, 2, (600, 1)) * (spread > 1)).astype(float)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors / 64)]
    bad = [(1000, None, "x"), (1001, [1.0] * 4, "x"), (1002, [1.0, None, 1.0, 1.0, 1.0], "x"), (1003, [float("nan")] * 5, "x"), (1004, [float("inf")] * 5, "x"), (1005, [], "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, cluster string").drop("cluster").repartition(3)
    got, centers = centroids.cluster_vectors(centroids.whole_vectors(table, components=5), k=7, rounds=4)
    expected, expected_centers = plain_clusters(list(range(600)), vectors.astype(np.int64), 7, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == expected
    assert centers.tolist() == expected_centers.tolist()


def test_bounds_spare_distances_and_change_nothing():
    rng = np.random.default_rng(0)
    middle = rng.integers(-900, 900, (8, 6))
    vectors = (middle[rng.integers(0, 8, 2_000)] + rng.integers(-30, 30, (2_000, 6))).astype(float)
    history, cluster = middle[None].astype(np.int64), np.zeros(2_000, np.int32)
    measured, measured_in, evaluations = np.zeros((2_000, 8)), np.full((2_000, 8), -1), []
    for _ in range(5):
        cluster, distance, n = centroids.assign(vectors, cluster, measured, measured_in, history)
        apart = ((vectors[:, None] - history[-1][None]) ** 2).sum(2)
        assert (cluster == apart.argmin(1)).all() and (distance == apart.min(1)).all()
        evaluations.append(n)
        history = np.concatenate([history, history[-1:] + rng.integers(-20, 20, (1, 8, 6))])
    assert evaluations[0] == 16_000 and max(evaluations[1:]) < 4_000


def test_clusters_of_few_repeated_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.0]), (1, [0.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    got, centers = centroids.cluster_vectors(centroids.whole_vectors(few, components=1))
    assert sorted(r.distance for r in got.collect()) == [0, 0, 0] and len(centers) == 3
    got, centers = centroids.cluster_vectors(centroids.whole_vectors(few.limit(0), components=1))
    assert got.count() == 0 and len(centers) == 0


# ------------------------------------------------------------------------------------------------ spelling

def expected_variants(counts: dict[str, int]) -> set[tuple]:
    letters, found = sorted(set("".join(counts))), {}
    for word, n in counts.items():
        near = set()
        for i in range(len(word) + 1):
            near |= {word[:i] + word[i + 1:]} | {word[:i] + x + word[i + gap:] for x in letters for gap in (0, 1)}
        near = {x for x in near if x in counts and x != word}
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        found[word] = (form if form and counts[form] >= 10 * n else None, len(near))

    def root(word: str) -> str:
        return root(found[word][0]) if found[word][0] else word

    return {(w, form, root(w), counts[w], near, counts.get(form)) for w, (form, near) in found.items()}


def test_spelling_variants_match_brute_force(spark):
    rng, counts = random.Random(3), collections.Counter()
    for _ in range(60):
        word = "".join(rng.choices("aabné", k=8))
        counts[word] += rng.choice([2, 30, 400])
        for _ in range(4):  # chains of variants, with runs of equal letters and ties
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bb", word[at] * 2]) + word[at + 1:]
            counts[word] += rng.choice([1, 2, 2, 25])
    counts["a" * 300] = counts["a" * 299 + "b"] = 2
    counts["a" * 299] = 25
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("short", "x"), ("short", "x")]
    table = spark.createDataFrame(rows, "word string, n string").repartition(4)
    got = {tuple(r) for r in spelling_variants.spelling_variants(table).collect()}
    assert got == expected_variants({w: n for w, n in counts.items() if n > 1 and len(w) >= 7})
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0


def test_document_words_are_maximal_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCOLEOK-lettres7Abcdefg short x_Straßenbahn日本", "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, word string")
    assert sorted(r.word for r in spelling_variants.document_words(docs).collect()) == ["abcdefg", "lettres", "straßenbahn", "Écoleok"]
