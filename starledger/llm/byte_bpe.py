"""Byte-level BPE: encode whole texts to token ids and back, from a file of merge ranks."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.tables import read_table

#: Splits a text into the pieces that are encoded one by one; it goes with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Encoded words that a worker remembers before it drops those not in use; it bounds memory only.
REMEMBERED_WORDS = 500_000

#: Characters of text whose new words are encoded together.
GROUP_CHARS = 8 << 20

_NO_RANK = 1 << 60

# A space between two white-space characters, or between one and the end of the text.
_LONG_GAP = re.compile(r"\s (?:\s|\Z)|\A (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _merge_alone(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one piece by merging its lowest-ranked pair, the leftmost first, until none is left."""
    n = len(piece)
    parts: list[bytes | None] = [piece[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [(ranks[piece[i:i + 2]], i) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        rank, i = heapq.heappop(pairs)
        j = after[i]
        if parts[i] is None or j >= n or ranks.get(merged := parts[i] + parts[j]) != rank:
            continue
        parts[i], parts[j], after[i] = merged, None, after[j]
        if after[i] < n:
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < n and (new := ranks.get(parts[left] + parts[right])) is not None:
                heapq.heappush(pairs, (new, left))
    return [ranks[p] for p in parts if p is not None]


class MergeReplay:
    """Encodes many distinct pieces at once by replaying the merges over all of them together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._singles = np.array([ranks[bytes([b])] for b in range(256)])
        joins = {(ranks[token[:i]] << 32) + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self._pairs = np.array([*sorted(joins), 1 << 62])
        self._joined = np.array([*map(joins.get, self._pairs[:-1].tolist()), _NO_RANK])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs of neighbours merge into."""
        pair = (left << 32) + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._joined[at], _NO_RANK)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each non-empty piece as little-endian unsigned 32-bit integers.

        The pieces lie end to end in one array of tokens, each linked to its neighbours in the
        piece. An inverted index holds the places of every mergeable pair under its rank.
        Ranks are taken in ascending order, each at all its places at once; a merge touches its two
        neighbours only and files the new pairs under their own ranks. Should a merge create a pair that
        ranks before the current one, the order within the piece decides, and that piece is encoded alone.
        """
        if not pieces:
            return []
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n, ends = len(data), np.cumsum([len(p) for p in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        # Place n stands for no neighbour; its token is in no pair.
        token = np.append(self._singles[data], 1 << 29)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[starts] = n
        rank_at = np.append(self._rank(token[:n], token[after[:n]]), _NO_RANK)
        index: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def file(places: np.ndarray, ranks: np.ndarray) -> None:
            by = np.argsort(ranks, kind="stable")
            places, ranks = places[by], ranks[by]
            edges = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            edges = [0, *edges.tolist(), len(ranks)]
            for rank, a, b in zip(ranks[edges[:-1]].tolist(), edges, edges[1:], strict=False):
                if rank in index:
                    index[rank].append(places[a:b])
                else:
                    index[rank] = [places[a:b]]
                    heapq.heappush(order, rank)

        if len(first := np.flatnonzero(rank_at < _NO_RANK)):
            file(first, rank_at[first])
        alone: set[int] = set()
        while order:
            rank = heapq.heappop(order)
            found = index.pop(rank)
            at = np.concatenate(found) if len(found) > 1 else found[0]
            at = np.sort(at[rank_at[at] == rank])
            if not len(at):
                continue
            if len(at) > 1:
                at = at[np.append(True, at[1:] != at[:-1])]
                # Of pairs that overlap in a row, the first, third, ... are merged.
                linked = np.append(False, after[at[:-1]] == at[1:])
                if linked.any():
                    places = np.arange(len(at))
                    at = at[(places - np.maximum.accumulate(np.where(linked, 0, places))) % 2 == 0]
            gone = after[at]
            beyond = after[gone]
            passing = self._rank(np.full(len(at), rank), token[beyond])  # before what follows is merged, too
            token[at], after[at], before[beyond] = rank, beyond, at
            token[gone], rank_at[gone] = -1, _NO_RANK
            left = before[at]
            touched = np.concatenate([at, left[left < n]])
            new = rank_at[touched] = self._rank(token[touched], token[after[touched]])
            early = np.concatenate([at[passing < rank], touched[new < rank]])
            if len(early):
                alone.update(np.searchsorted(ends, early, side="right").tolist())
            later = (new < _NO_RANK) & (new > rank)
            if later.any():
                file(touched[later], new[later])
        left = token[:n] >= 0
        ids = token[:n][left].astype("<u4").tobytes()
        stops = 4 * np.cumsum(np.add.reduceat(left, starts, dtype=np.int64))
        encoded = [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
        for k in alone:
            encoded[k] = np.array(_merge_alone(pieces[k], self.ranks), "<u4").tobytes()
        return encoded


class ByteBpe:
    """Encodes and decodes texts, looking up what it has met before."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._replay = MergeReplay(ranks)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._words: dict[str, bytes] = {}
        self._token = {rank: token for token, rank in ranks.items()}

    def _pieces(self, text: str) -> list[bytes]:
        # A space and Latin letters are one piece by the pattern.
        if text[:1] == " " and text[1:].isalpha() and max(text) < "\u0250":
            return [text.encode()]
        return [piece.encode() for piece in self._pattern.findall(text)]

    def _encode_new(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, piece by piece."""
        split = list(map(self._pieces, texts))
        distinct = {piece for pieces in split for piece in pieces}
        ids = {piece: np.array([rank], "<u4").tobytes() for piece in distinct if (rank := self._ranks.get(piece)) is not None}
        rest = [piece for piece in distinct if piece not in ids]
        ids.update(zip(rest, self._replay.encode(rest), strict=True))
        return [ids[pieces[0]] if len(pieces) == 1 else b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty.

        A piece holds a space at its front only. A text can therefore be cut before each space,
        and what follows one is encoded once however often it occurs. This does not hold inside
        longer runs of white space; a text with such runs is split as a whole.
        """
        texts = [text or "" for text in texts]
        whole = [bool(_LONG_GAP.search(text)) for text in texts]
        met: set[str] = set()
        for text, is_whole in zip(texts, whole, strict=True):
            if not is_whole:
                met.update(text.split(" ")[1:])
        new = list(met.difference(self._words))
        if len(self._words) + len(new) > REMEMBERED_WORDS:
            # Words that are in use stay, and with them the common ones.
            self._words = {word: self._words[word] for word in met if word in self._words}
        del met
        first = [text if is_whole else text.split(" ", 1)[0] for text, is_whole in zip(texts, whole, strict=True)]
        encoded = self._encode_new([" " + word for word in new] + first)
        self._words.update(zip(new, encoded, strict=False))
        look_up = self._words.__getitem__
        return [ids if is_whole else ids + b"".join(map(look_up, text.split(" ")[1:]))
                for ids, text, is_whole in zip(encoded[len(new):], texts, whole, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


#: The encoder of each vocabulary, kept between the tasks of a worker.
_ENCODERS: dict[str, ByteBpe] = {}


def _text_groups(column: pa.Array, most: int = GROUP_CHARS) -> Iterator[list[str | None]]:
    """The texts in lists of about ``most`` characters."""
    group, size = [], 0
    for value in column:
        group.append(text := value.as_py())
        size += len(text or "")
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def tokenize(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``decoded`` (binary).

    ``decoded`` is made from the ids and equals the text's UTF-8. Null counts as empty. Columns
    of ``docs`` with these names are replaced.
    """
    vocabulary = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    at = kept.index(text_col)
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, T.BinaryType()) for c in ("token_ids", "decoded")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _ENCODERS.get(vocabulary) or _ENCODERS.setdefault(vocabulary, ByteBpe(shared.value))
        for batch in batches:
            first = 0
            for texts in _text_groups(batch.column(at)):
                ids = bpe.encode_batch(texts)
                rows = batch.slice(first, len(texts))
                first += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(ids, pa.binary()), pa.array([bpe.decode(x) for x in ids], pa.binary())],
                    [*kept, "token_ids", "decoded"])

    return docs.select(*kept).mapInArrow(encode, schema)


def add_token_ids(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``tokenize`` by a rank file, by default the multilingual one in the folder TOKENIZER_DIR."""
    return tokenize(docs, read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its number of tokens, and digests of the ids and of the decoded text."""
    tokens = add_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"))
    return tokens.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
