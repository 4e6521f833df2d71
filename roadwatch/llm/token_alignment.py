"""How the tokens of two tokenizers cover the same texts.

The tokens of each tokenizer end at rising byte offsets.  Merging both lists of ends cuts
the text into stretches, each of which lies in exactly one token of either: an overlap.
Offsets at which both have an end close a group of tokens with the same bytes.

The merge is divided along its path: a binary search on evenly spaced diagonals finds how
much of either list the first so many ends take.  This gives pieces of equal work that
need nothing from each other, however long a text is and however unevenly its ends lie.
Groups cut by a border between pieces are put together from the ends that both sides found.

How often two tokens overlap is counted over the whole corpus.  Each run of texts sends its
distinct pairs, packed in buckets by the second tokenizer's id, and gets the totals back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadwatch.llm.tables import stored
from roadwatch.llm.words import text_slices

PIECE = 200_000  # token ends merged at a time
BUCKETS = 256  # enough, as the pairs are bounded by the two vocabularies
MOST_WORDS = 400_000
RUN = "run long, doc_ids array<long>, digests array<string>, figures binary, links binary, pairs binary, counts binary"
FIGURES = ("n_a", "n_b", "n_groups", "n_links")
_UNEVEN = re.compile(r"  |\s \s|^ | $")
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the usual byte-level split
_LATIN_END = "\u0250"
# Byte-level vocabularies write these bytes as the characters of the same number, and the
# others, in rising order, as those from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_level_pieces(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each entry of a byte-level vocabulary."""
    value = {chr(b): b for b in _SHOWN}
    value |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [b""] * (1 + max(vocabulary.values()))
    for entry, k in vocabulary.items():
        pieces[k] = bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode()
    return pieces


def sentence_pieces(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece of a SentencePiece vocabulary."""
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]


class ByteLevelWords:
    """Encodes words as the given byte-level tokenizer does, in a faster library where both must agree.

    They do if ids follow the order of the merges.  Letters outside the Latin ones go to the
    tokenizer itself, as the libraries may know different versions of Unicode.
    """

    def __init__(self, model: bytes) -> None:
        described = json.loads(model)
        self.exact = Tokenizer.from_str(model.decode())
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.exact.no_padding()
        self.pieces = byte_level_pieces(self.exact)
        special = {token["id"] for token in described["added_tokens"]}
        vocabulary, merges = described["model"]["vocab"], described["model"]["merges"]
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if made != list(range(256, 256 + len(made))) or described["normalizer"]:
            raise ValueError("this is not a plain byte-level tokenizer whose ids follow its merges")
        self.fast = tiktoken.Encoding("words", pat_str=_PRE_TOKENS, special_tokens={},
                                      mergeable_ranks={p: k for k, p in enumerate(self.pieces) if k not in special})

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        return [self.fast.encode_ordinary(w) if w.isascii() or max(w) < _LATIN_END
                else self.exact.encode(w, add_special_tokens=False).ids for w in words]


class WordTokens(dict):
    """Numbers distinct words and holds the tokens of each, with the space before it, for both tokenizers.

    Neither joins characters over a space that ends a word, so a text's tokens are those of
    its words.  Texts with uneven spaces are encoded whole.
    """

    def __init__(self, byte_level: bytes, piece_model: bytes) -> None:
        super().__init__()
        self.first, self.second = ByteLevelWords(byte_level), SentencePieceProcessor(model_proto=piece_model)
        self.pieces = self.first.pieces, sentence_pieces(self.second)
        self.sizes = [np.array([len(p) for p in pieces]) for pieces in self.pieces]
        self.forget()

    def forget(self) -> None:
        """Start anew."""
        self.clear()
        self.new: list[str] = []
        self.ids, self.starts, self.same = [np.zeros(0, np.int64)] * 2, [np.zeros(1, np.int64)] * 2, np.zeros(0, bool)

    def __missing__(self, word: str) -> int:
        self[word] = code = self._add(word)
        return code

    def _add(self, text: str) -> int:
        self.new.append(text)
        return len(self.same) + len(self.new) - 1

    def number(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of the parts of each text, whose tokens are known from then on."""
        parts = [np.array([self._add(text)] if _UNEVEN.search(text) else list(map(self.__getitem__, text.split(" "))) if text
                          else [], np.int64) for text in texts]
        if self.new:
            self._encode()
        return parts

    def _encode(self) -> None:
        spaced = [" " + text for text in self.new]
        raw, ends = [text.encode() for text in spaced], []
        for k, found in enumerate((self.first.encode(spaced), self.second.encode(self.new, num_threads=1))):
            ids = np.array(list(chain.from_iterable(found)), np.int64)
            starts = np.cumsum([0] + [len(x) for x in found])
            ends.append(np.concatenate([[0], np.cumsum(self.sizes[k][ids])])[starts])
            self.starts[k] = np.concatenate([self.starts[k], starts[1:] + len(self.ids[k])])
            self.ids[k] = np.concatenate([self.ids[k], ids])
            made = b"".join([self.pieces[k][i] for i in ids.tolist()])
            same = np.array([made[lo:hi] == text for text, lo, hi in zip(raw, ends[k].tolist(), ends[k][1:].tolist())], bool)
            kept = same if k == 0 else kept & same
        self.same, self.new = np.concatenate([self.same, kept]), []


def _taken(starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of all ``codes`` lie, one after the other, and how many come before each code."""
    count = starts[codes + 1] - starts[codes]
    before = np.concatenate([[0], np.cumsum(count)])
    return np.repeat(starts[codes] - before[:-1], count) + np.arange(before[-1]), before


def merge_path(a: np.ndarray, b: np.ndarray, pieces: int) -> list[tuple[int, int]]:
    """Cut two sorted arrays so that each piece takes as many ends; returns what lies before each cut.

    Equal ends, one from either array, stay in the same piece.
    """
    diagonal = np.arange(1, pieces) * (len(a) + len(b)) // pieces
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low, high = np.where(open_ & more, middle + 1, low), np.where(open_ & ~more, middle, high)
    other = diagonal - low
    other += (low > 0) & (other < len(b)) & (a[low - 1] == b[np.minimum(other, len(b) - 1)])
    return [(0, 0), *zip(low.tolist(), other.tolist()), (len(a), len(b))]


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, given the tokens' ends: the end of each overlap and both tokens."""
    cuts = merge_path(a, b, max(1, -(-(len(a) + len(b)) // piece)))
    found = []
    for (i, j), (next_i, next_j) in zip(cuts[:-1], cuts[1:]):
        ends = np.unique(np.concatenate([a[i:next_i], b[j:next_j]]))
        # The token that ends first from here on may end in a later piece.
        found.append((ends, i + np.searchsorted(a[i : next_i + 1], ends), j + np.searchsorted(b[j : next_j + 1], ends)))
    ends, left, right = (np.concatenate(x) for x in zip(*found))
    return ends, left, right


def _group_digests(ids: tuple, closes: tuple, bounds: np.ndarray, names: np.ndarray, second: int) -> list[str]:
    """The digest of each text's groups; ``bounds``: how many tokens lie before each text."""
    group = [np.cumsum(c) - c for c in closes]
    ends = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in closes]
    written = np.empty(len(ids[0]) + len(ids[1]), np.int32)
    written[np.arange(len(ids[0])) + ends[1][group[0]]] = 2 * ids[0] + closes[0]
    written[np.arange(len(ids[1])) + ends[0][group[1] + 1]] = second + 2 * ids[1] + closes[1]
    digests = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        digest = hashlib.sha256()
        for at in range(lo, hi, PIECE):
            part = "".join(names[written[at : min(at + PIECE, hi)]].tolist())
            digest.update((part if at + PIECE < hi else part[:-1]).encode())
        digests.append(digest.hexdigest() if hi > lo else "")
    return digests


def _aligned(byte_level: bytes, piece_model: bytes):
    """One row for each run of texts: figures and digests of each text, and all overlaps as pairs of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(byte_level, piece_model)
        sizes = words.sizes
        second = 2 * len(sizes[0])
        names = np.array([f"{k}{mark}" for s, last in zip(sizes, "|;") for k in range(len(s)) for mark in ("," + last)], object)
        for batch in batches:
            for at, texts in text_slices(batch.column(2), 2_000_000):
                if len(words) > MOST_WORDS or len(words.ids[0]) > 10 * MOST_WORDS:
                    words.forget()
                parts = [p if words.same[p].all() else p[:0] for p in words.number(texts.to_pylist())]
                codes = np.concatenate(parts)
                text_ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                ids, ends, before = [], [], []
                for held, starts, size in zip(words.ids, words.starts, sizes):
                    place, first = _taken(starts, codes)
                    ids.append(held[place])
                    ends.append(np.cumsum(size[ids[-1]]))
                    before.append(first[text_ends])
                yield _run_row(batch.column(0)[at].as_py(), batch.column(1).slice(at, len(texts)), ids, ends, before, names, second)
    return run


def _run_row(run: int, doc_ids: pa.Array, ids: list, ends: list, before: list, names: np.ndarray, second: int) -> pa.RecordBatch:
    cut, left, right = overlaps(*ends) if len(ids[0]) else (np.zeros(0, np.int64),) * 3
    closed = (ends[0][left] == cut) & (ends[1][right] == cut)
    closes = [np.zeros(len(x), bool) for x in ids]
    closes[0][left[closed]] = closes[1][right[closed]] = True
    digests = _group_digests(ids, closes, before[0] + before[1], names, second)
    links = np.concatenate([[0], np.searchsorted(cut, ends[0], side="right")])[before[0]]
    groups = np.concatenate([[0], np.cumsum(closes[0])])[before[0]]
    pairs, place, count = np.unique(ids[1][right] << 32 | ids[0][left], return_inverse=True, return_counts=True)
    order = np.argsort((pairs >> 32) % BUCKETS, kind="stable")
    rank = np.empty(len(pairs), np.int32)
    rank[order] = np.arange(len(pairs))
    figures = np.stack([np.diff(x) for x in (*before, groups, links)]).astype(np.int64)
    return pa.record_batch({
        "run": pa.array([run], pa.int64()), "doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
        "digests": [digests], "figures": [figures.tobytes()], "links": [zstandard.compress(rank[place].tobytes(), 1)],
        "pairs": [pairs[order].tobytes()], "counts": [count[order].tobytes()]})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each run, with their counts, by bucket."""
    for row in _rows(batches):
        pairs, counts = (np.frombuffer(row[c], np.int64) for c in ("pairs", "counts"))
        edges = np.searchsorted((pairs >> 32) % BUCKETS, np.arange(BUCKETS + 1)).tolist()
        cut = [(b, lo, hi) for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])) if hi > lo]
        yield pa.record_batch({
            "bucket": pa.array([b for b, _, _ in cut], pa.int32()), "run": pa.array([row["run"]] * len(cut), pa.int64()),
            "pairs": pa.array([pairs[lo:hi].tobytes() for _, lo, hi in cut], pa.binary()),
            "counts": pa.array([counts[lo:hi].tobytes() for _, lo, hi in cut], pa.binary())})


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, np.concatenate([c for _, c in held]))
    return pairs, total


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each bucket; counts that are the highest of their second id become negative."""
    bucket, held, size = None, [], 0

    def summed() -> pa.RecordBatch:
        pairs, total = _added(held)
        owner = pairs >> 32
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        highest = np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(pairs))))
        total[total == highest] *= -1
        return pa.record_batch({"bucket": pa.array([bucket], pa.int32()), "pairs": [pairs.tobytes()], "counts": [total.tobytes()]})

    for row in _rows(batches):
        if held and row["bucket"] != bucket:
            yield summed()
            held, size = [], 0
        bucket = row["bucket"]
        held.append(tuple(np.frombuffer(row[c], np.int64) for c in ("pairs", "counts")))
        size += len(held[-1][0])
        if size > 2 * len(held[0][0]) + 1_000_000:
            held = [_added(held)]
            size = len(held[0][0])
    if held:
        yield summed()


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The totals of a bucket come first and are held; the runs that ask for them pass by."""
    known = total = np.zeros(0, np.int64)
    for row in _rows(batches):
        pairs = np.frombuffer(row["pairs"], np.int64)
        if row["run"] is None:
            known, total = pairs, np.frombuffer(row["counts"], np.int64)
        else:
            yield pa.record_batch({"run": pa.array([row["run"]], pa.int64()), "bucket": pa.array([row["bucket"]], pa.int32()),
                                   "totals": [total[np.searchsorted(known, pairs)].tobytes()]})


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        replies = sorted(row["replies"] or [], key=lambda r: r["bucket"])
        totals = np.frombuffer(b"".join(r["totals"] for r in replies), np.int64)
        links = totals[np.frombuffer(zstandard.decompress(row["links"]), np.int32)]
        figures = np.frombuffer(row["figures"], np.int64).reshape(len(FIGURES), -1)
        bounds = np.concatenate([[0], np.cumsum(figures[-1])])
        best, total = (np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[bounds]) for x in (links < 0, np.abs(links)))
        yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()), **dict(zip(FIGURES, figures)),
                               "n_best": best, "count_sum": total, "groups_sha256": pa.array(row["digests"], pa.string())})


def align_tokens(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """Compare how two tokenizers cut every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``byte_level`` is a
    byte-level tokenizer file (JSON), applied to a space and the text, ``piece_model`` a
    SentencePiece model that adds the space itself; special strings in texts are plain text.
    Returns one row per input row:

    * ``doc_id``, ``n_a`` and ``n_b``, the tokens of either;
    * ``n_groups``, stretches between offsets at which tokens of both end, and their digest
      ``groups_sha256``: ids as in ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``, pairs of tokens that overlap; ``count_sum``, the sum of how often their two
      ids overlap in the whole corpus; ``n_best``, the links for which no other id overlaps the
      second tokenizer's id more often, ties included.

    Texts that are null or empty, or that a tokenizer changes, have no tokens: all figures
    are 0 and the digest is empty.  Repeated rows count each time; an empty table gives an
    empty result.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("run"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    runs = stored(texts.mapInArrow(_aligned(byte_level, piece_model), RUN), "aligned")
    dealt = runs.select("run", "pairs", "counts").mapInArrow(_dealt, "bucket int, run long, pairs binary, counts binary")
    totals = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_totals, "bucket int, pairs binary, counts binary")
    asked = totals.select("bucket", F.lit(None).cast("long").alias("run"), "pairs", "counts").union(
        dealt.select("bucket", "run", "pairs", F.lit(None).cast("binary")))
    answers = asked.repartition("bucket").sortWithinPartitions("bucket", F.col("run").asc_nulls_first()).mapInArrow(
        _answers, "run long, bucket int, totals binary")
    replies = answers.groupBy("run").agg(F.collect_list(F.struct("bucket", "totals")).alias("replies"))
    figures = ", ".join(f"{name} long" for name in (*FIGURES, "n_best", "count_sum"))
    return runs.drop("pairs", "counts").join(replies, "run", "left").mapInArrow(
        _finished, f"doc_id long, {figures}, groups_sha256 string")
