"""Corpus operators against brute force, known answers and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from starledger.llm import (
    boosted_trees,
    byte_bpe,
    exact_dedup,
    language_id,
    near_dedup,
    quality,
    repeated_passages,
    source_mix,
    top_k_search,
    toxicity,
    warc,
)
from starledger.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string, n_words string, slot string, hash string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), byte_bpe.RANK_FILE)


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 7))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, repeated rows, near copies, one very long text, and clashing extra columns."""
    base = words(120, 1)
    texts = [None, "", " \t\n", "one", "Two words", " ".join(base), " ".join(base), "  ".join(base) + "\n",
             " ".join(base[:60] + ["changed"] + base[61:]), " ".join(words(40_000, 2)), " ".join(["again"] * 90), "日本語 текст ñ 🎉", "\x1c a    b"]
    rows = [(i, t, "en", None if i % 3 else f"s{i % 2}") for i, t in enumerate(texts)]
    rows += [rows[5], rows[3], (None, "no id", None, None), (None, None, None, None)]
    return [(*r, *["x"] * 5) for r in rows]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


def constant_model():
    return boosted_trees.fit_boosted_trees(np.zeros((0, len(quality.STATISTICS))), np.zeros(0))


OPERATORS = {
    "exact": lambda d: exact_dedup.mark_exact_duplicates(d),
    "toxicity": lambda d: toxicity.tag_toxicity(d, toxicity.fit_toxicity_model(d, d.select("doc_id", F.lit(1).alias("toxic")))),
    "quality": lambda d: quality.score_quality(d, constant_model()),
    "bpe": lambda d: byte_bpe.tokenize(d, byte_bpe.read_ranks(RANKS)),
    "near": lambda d: near_dedup.near_duplicate_groups(d),
    "language": lambda d: language_id.identify_languages(d, language_id.fit_language_model(d)),
    "mix": lambda d: source_mix.taken_words(d),
    "passages": lambda d: repeated_passages.remove_repeated_passages(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_one_result_and_empty_tables_work(odd_docs, name):
    assert OPERATORS[name](odd_docs).count() == len(odd_rows())
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.content_hash, lambda t: F.substring(F.md5(t), 1, 1)], ids=["hash", "colliding hash"])
def test_exact_duplicates_keep_the_longest_then_the_smallest_id(odd_docs, digest):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.mark_exact_duplicates(odd_docs, digest=digest).collect() if r.doc_id is not None}
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        groups["".join((text or "").split(" ")).translate({c: None for c in range(9, 14)})].append((-len(text or ""), doc_id))
    for members in groups.values():
        best = min(m for m in members if m[1] is not None) if any(m[1] is not None for m in members) else None
        for _, doc_id in members:
            if doc_id is not None:
                assert got[doc_id] == (best[1], len(members))


def test_one_row_of_each_text_stays(odd_docs):
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == exact_dedup.mark_exact_duplicates(odd_docs).select("text_sha256").distinct().count()


def test_token_ids_match_the_tokenizer_library_and_decode():
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = [r[1] for r in odd_rows()] + ["".join(rng.choices("etaoin '.\n\t 1é", k=rng.randint(1, 80))) for _ in range(3_000)] + ["e" * 4_000]
    bpe = byte_bpe.ByteBpe(ranks)
    for text, ids in zip(texts, bpe.encode_batch(texts), strict=True):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode_ordinary(text or "")
        assert bpe.decode(ids) == (text or "").encode()


def test_marginals_match_all_labelings():
    rng, step = np.random.default_rng(0), np.array([[1.5, 0.4], [0.7, 2.0]])
    evidence, first = rng.normal(size=7), np.array([1, 0, 0, 0, 1, 0, 0], bool)
    own, before, after = toxicity.forward_backward(evidence, first, step)
    odds, want = own * before * after, []
    for part in (evidence[:4], evidence[4:]):
        weight = {y: np.exp(part @ np.array(y)) * np.prod([step[a, b] for a, b in itertools.pairwise(y)]) for y in itertools.product((0, 1), repeat=len(part))}
        want += [sum(w for y, w in weight.items() if y[i]) / sum(weight.values()) for i in range(len(part))]
    assert np.allclose(odds / (1 + odds), want)


def test_viterbi_finds_the_best_path():
    rng, first = np.random.default_rng(1), np.array([1, 0, 0, 0, 1, 0, 0], bool)
    for _ in range(20):
        scores = rng.normal(size=(7, 3)) * 2
        want = [y for part in (scores[:4], scores[4:]) for y in max(
            itertools.product(range(3), repeat=len(part)),
            key=lambda y, part=part: sum(part[i, k] for i, k in enumerate(y)) - 1.3 * sum(a != b for a, b in itertools.pairwise(y)))]
        assert language_id.viterbi(scores, first, 1.3).tolist() == want


@pytest.mark.parametrize(("report", "label", "least"), [(quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_scores_hold_on_documents_kept_from_training(spark, sf001, report, label, least):
    rows = report(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").select("predicted", label).collect()
    assert len(rows) > 30 and sum(a == b for a, b in rows) >= least * len(rows)


def test_languages_hold_on_documents_kept_from_training(spark, sf001):
    rows = language_id.document_languages(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert rows.filter("lang_pred = lang").count() >= 0.97 * rows.count() > 100


def test_near_duplicate_groups_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sets, holders = {}, collections.defaultdict(list)
    for row in docs.select("doc_id", "text").collect():
        w = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
        for shingle in sets[row.doc_id]:
            holders[shingle].append(row.doc_id)
    group = {i: i for i in sets}
    shared = collections.Counter(pair for ids in holders.values() for pair in itertools.combinations(sorted(ids), 2))
    for (a, b), common in shared.items():
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_dedup.near_duplicates(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_pairs_are_compared_in_the_first_band_they_share(spark):
    """The sketches' bytes agree in every band, but the documents share only band 3, and neither is its hub."""
    texts, same = {2: "a b c d e f", 3: "a b c d e f", 1: "u v w x y z"}, [7] * near_dedup.BANDS
    members = spark.createDataFrame([(7, 3, i, 1) for i in texts], "key long, band int, rep long, hub long")
    apart = {i: [same[n] if n >= 3 else i * 100 + n for n in range(near_dedup.BANDS)] for i in texts}
    sketch = bytearray(near_dedup.BANDS * near_dedup.BAND_ROWS)
    sketches = spark.createDataFrame([(i, apart[i], sketch) for i in texts], "rep long, bands array<long>, sketch binary")
    sets = near_dedup._shingle_table(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4)
    none = spark.createDataFrame([], "id long, component long")
    assert [tuple(r) for r in near_dedup._missing_links(members, none, sketches, sets, 80).collect()] == [(2, 3)]


def test_a_common_passage_sends_one_row_a_slice_to_its_hash():
    rows = pa.record_batch({"doc": pa.array([7, 3, 5, 3]), "twin": pa.array([0, 1, 0, 1], pa.int32())})
    owner, places = np.array([0, 0, 1, 2, 3]), np.array([4, 9, 2, 0, 2])  # rows 1 and 3 are the same document
    hashes, check = np.array([11, 12, 11, 11, 11], np.uint64), np.zeros(5, np.int32)
    for first_too, first_place in ((True, ~2), (False, 2)):
        got = repeated_passages._places(rows, hashes, check, owner, places, first_too).to_pylist()
        assert [(r["doc"], r["place"]) for r in got if r["hash"] == 11] == [(3, first_place)]
        assert [(r["doc"], r["place"]) for r in got if r["hash"] == 12] == [(7, 9)]
        assert sorted((r["doc"], r["place"]) for r in got if r["hash"] not in (11, 12)) == [(5, ~0), (7, ~4)]


def test_repeated_passages_match_brute_force(spark):
    passage, base = words(30, 7), [words(60, s) for s in range(6)]
    texts = [base[0] + passage + base[1], base[2] + passage, passage[:19] + base[3], ["la"] * 50, base[4], base[4], passage[5:27] + base[5] + passage, []]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        drop = [False] * len(text)
        for s in range(len(text) - 19):
            run = tuple(text[s:s + 20])
            if run in seen:
                drop[s:s + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(text), sum(drop), " ".join(w for w, d in zip(text, drop, strict=True) if not d))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_archives_round_trip_with_revisits(spark):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>x</p>"), (5, "u", "é" * 70_000), (None, "u", "lone"), (9, "u", "<p>x</p>")]
    root = new_run_dir(spark, "archive-test") + "/warc"
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), root, file_bytes=300)
    got = {r.page_id: r for r in warc.read_archives(manifest, root).collect()}
    assert len(got) == len(pages) and manifest.count() > 1
    for page_id, _, html in pages:
        data, of = (html or "").encode(), {1: 9, 4: 9, 2: 3}.get(page_id)
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), of)
        assert r.payload == (None if of else data)
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), root + "-empty").count() == 0


def test_mix_reaches_its_targets_and_repeats_itself(spark, sf001):
    rows = source_mix.source_mix(spark, sf001).toPandas()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    totals = rows.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert (abs(totals["taken"] / totals["target"] - 1) < 0.05).all()
    assert source_mix.source_mix(spark, sf001).toPandas().sort_values("doc_id")["taken"].tolist() == rows.sort_values("doc_id")["taken"].tolist()
    assert source_mix.source_targets([10, 10, 1000]) == [20.0, 20.0, 1490.0]
    assert source_mix.deal_slots([7, 0, 30], 5).sum(axis=0).tolist() == [7, 0, 30]


def test_mixed_blocks_keep_white_space_and_part_documents(spark):
    gaps = [" ", "\n", "\n\n    ", "\t", " \r\n"]
    texts = {f"s{n}": "\n  " * (n % 2) + "".join(f"{i}é{gaps[(i + n) % 5]}" for i in range(n)) for n in (1, 4, 5, 23)}
    docs = spark.createDataFrame([(i, text, source) for i, (source, text) in enumerate(texts.items())], "doc_id long, text string, source string")
    once = {"block_words": 4, "factor": 1.0, "most_times": 1}
    blocks = source_mix.mixed_blocks(docs, **once).collect()
    for source, text in texts.items():
        assert "".join(sorted((r.text for r in blocks if r.source == source), key=lambda t: int(t.split("é")[0]))) == text
    pair = spark.createDataFrame([(1, "def f():\n\treturn", "s"), (2, "  next\n", "s")], docs.schema)
    assert [r.text for r in source_mix.mixed_blocks(pair, **once).collect()] == ["def f():\n\treturn\n\n  next\n"]


def test_small_mixes_have_many_shards_with_their_sources_mixed(spark):
    docs = spark.createDataFrame([(i, "word " * 300, f"s{i}") for i in range(2)], "doc_id long, text string, source string")
    shards = collections.defaultdict(dict)
    for r in source_mix.plan_mix(docs, block_words=1).slots.collect():
        shards[r.shard][r.slot] = r.source_no
    assert len(shards) == 30 and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert len({sum(s.values()) for s in shards.values()}) > 3
    assert sum([s[i] for i in sorted(s)] != sorted(s.values()) for s in shards.values()) > 20


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)] + [(100, [1.0] * 6), (7, [0.5]), (301, None), (302, [float("nan")] * 6), (400, [1.0, None])]
    got = top_k_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, k=5).collect()
    usable = [(i, np.floor(1024 * np.array(v, np.float32).astype(float))) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    want = []
    for place, (i, v) in enumerate(usable):
        if i % 100 == 0:
            scores = sorted((-int(v[:len(u)] @ u[:len(v)]), j) for at, (j, u) in enumerate(usable) if at != place)
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == sorted(want)
