"""Phrases whose words belong together, mined as relations of occurrences.

A piece is a stretch of text between punctuation marks, and phrases lie within pieces.

1. The words of all texts are stored as a relation of occurrences, sorted by place.  Places
   count on through a piece and skip one number after it.
2. The relation of the frequent phrases of one length is joined with itself one place on,
   which gives the places of all phrases one word longer that may be frequent.
3. These are counted, and only the frequent ones stay for the next length.
4. Each frequent phrase is scored by how much more often it occurs than its two parts would
   meet by chance.

Relations are packed, one row for each chunk of texts, so the join merges sorted arrays and
moves nothing.  Only the counts of distinct phrases travel, dealt into buckets by a hash:
the most frequent phrase costs one number a chunk, like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored
from roadwatch.llm.words import mixed

RELATION = "chunk long, places binary, codes binary, ids binary"
COUNTS = "bucket int, chunk long, ids binary, counts binary"
REPLY = "chunk long, frequent binary, own binary, totals binary"
TOLD = "told_places binary, told_counts binary"
CHUNK_CHARS = 8_000_000
BUCKET_WORDS = 2_000_000  # words of the corpus for each bucket of counts

_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK, _IS_SPACE = np.zeros(256, bool), np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_IS_SPACE[list(_BREAKS + b" \t")] = True
_TO_SPACE = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int32).tobytes(), 1) if len(values) else b""


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data) if data else b"", np.int32)


def _parts(text: str, most: int) -> Iterator[str]:
    """Cut a text longer than ``most`` after the last end of a piece before that, if there is one."""
    while len(text) > most:
        cut = 1 + max(text.rfind(chr(mark), 0, most) for mark in _BREAKS)
        if not cut:
            break
        yield text[:cut]
        text = text[cut:]
    yield text


def occurrences(raw: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The place of each word, its number in the list of distinct words, and that list."""
    data = np.frombuffer(raw, np.uint8)
    solid = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    starts = np.flatnonzero(solid[1:-1] & ~solid[:-2])
    pieces = np.searchsorted(np.flatnonzero(_IS_BREAK[data]), starts)
    new_piece = np.concatenate([[0], np.cumsum(pieces[1:] != pieces[:-1])])[: len(starts)]
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in raw.translate(_TO_SPACE).split()),
                        np.int32, len(starts))
    return (np.arange(len(starts)) + new_piece).astype(np.int32), codes, list(numbers)


def _chunks(most: int):
    """One row for each chunk of texts of one language, with its words in plain text as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[str]] = {}
        size, name = 0, TaskContext.get().partitionId() << 32

        def packed(lang: str, texts: list[str]) -> pa.RecordBatch:
            places, codes, words = occurrences("\n".join(texts).encode().lower())
            seed = xxhash.xxh3_64_intdigest(lang.encode())
            ids = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words], np.uint64)
            return pa.record_batch({
                "chunk": pa.array([name], pa.int64()), "places": [_pack(np.diff(places, prepend=0))], "codes": [_pack(codes)],
                "ids": [ids.tobytes()], "lang": [lang], "n_words": pa.array([len(codes)], pa.int64()),
                "words": [zstandard.compress(b" ".join(words), 1)]})

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part in _parts(text, most):
                    held.setdefault(lang, []).append(part)
                    size += len(part) + 1
                    if size >= most:
                        for name, entry in enumerate(held.items(), name + 1):
                            yield packed(*entry)
                        held, size = {}, 0
        for name, entry in enumerate(held.items(), name + 1):
            yield packed(*entry)
    return run


class Relation:
    """Where phrases start, in order: occurrence i is phrase ``ids[codes[i]]`` at ``places[i]``."""

    def __init__(self, places: np.ndarray, codes: np.ndarray, ids: np.ndarray) -> None:
        self.places, self.codes, self.ids = places, codes, ids

    @classmethod
    def read(cls, row: dict) -> Relation:
        """From a packed row."""
        return cls(np.cumsum(_unpack(row["places"]), dtype=np.int32), _unpack(row["codes"]),
                   np.frombuffer(row["ids"], np.uint64))

    def extended(self) -> Relation:
        """Join the relation with itself one place on: the phrases that are one word longer."""
        at = np.flatnonzero(np.diff(self.places) == 1)  # places are sorted, so partners are neighbours
        both = self.codes[at].astype(np.int64) * len(self.ids) + self.codes[at + 1]
        pairs, codes = np.unique(both, return_inverse=True)
        left, right = np.divmod(pairs, max(1, len(self.ids)))
        ids = mixed(self.ids[left] * np.uint64(0x9E3779B97F4A7C15) + self.ids[right])
        return Relation(self.places[at], codes.astype(np.int32), ids)

    def among(self, frequent: np.ndarray) -> Relation:
        """The occurrences of the given phrases."""
        stays = np.isin(self.ids, frequent)
        number = np.cumsum(stays, dtype=np.int32) - 1
        here = stays[self.codes]
        return Relation(self.places[here], number[self.codes[here]], self.ids[stays])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _candidates(row: dict, length: int) -> Relation:
    relation = Relation.read(row)
    return relation.extended() if length > 1 else relation


def _counted(length: int, buckets: int):
    """The distinct phrases of each chunk with their counts, dealt into buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            relation = _candidates(row, length)
            counts = np.bincount(relation.codes, minlength=len(relation.ids)).astype(np.uint32)
            home = (relation.ids % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(home, kind="stable")
            ids, counts = relation.ids[order], counts[order]
            edges = np.searchsorted(home[order], np.arange(buckets + 1))
            cut = [(b, lo, hi) for b, (lo, hi) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if hi > lo]
            yield pa.record_batch({
                "bucket": pa.array([b for b, _, _ in cut], pa.int32()), "chunk": pa.array([row["chunk"]] * len(cut), pa.int64()),
                "ids": pa.array([ids[lo:hi].tobytes() for _, lo, hi in cut], pa.binary()),
                "counts": pa.array([counts[lo:hi].tobytes() for _, lo, hi in cut], pa.binary())})
    return run


def _frequent(least: int):
    """Tell each chunk which of its phrases are frequent; the first to hold one learns its count."""
    def answer(held: list[dict]) -> pa.RecordBatch:
        parts = [np.frombuffer(row["ids"], np.uint64) for row in held]
        values, first, place = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        totals = np.zeros(len(values), np.int64)
        np.add.at(totals, place, np.concatenate([np.frombuffer(row["counts"], np.uint32) for row in held]))
        at, out = 0, []
        for row, part in zip(held, parts):
            mine = place[at : at + len(part)]
            often = totals[mine] >= least
            own = often & (first[mine] == np.arange(at, at + len(part)))
            at += len(part)
            if often.any():
                out.append((row["chunk"], part[often].tobytes(), part[own].tobytes(), totals[mine[own]].tobytes()))
        chunks, *rest = zip(*out) if out else ((),) * 4
        return pa.record_batch({"chunk": pa.array(chunks, pa.int64()),
                                **{name: pa.array(x, pa.binary()) for name, x in zip(("frequent", "own", "totals"), rest)}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in _rows(batches):
            if held and held[0]["bucket"] != row["bucket"]:
                yield answer(held)
                held = []
            held.append(row)
        if held:
            yield answer(held)
    return run


def _kept(length: int):
    """The relation of frequent phrases, and a place and the count of those this chunk has to spell out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            frequent, own, totals = (np.frombuffer(b"".join(r[c] for r in row["replies"]), kind) for c, kind in (
                ("frequent", np.uint64), ("own", np.uint64), ("totals", np.int64)))
            relation = _candidates(row, length).among(frequent)
            some_place = np.zeros(len(relation.ids), np.int32)
            some_place[relation.codes] = relation.places
            order = np.argsort(relation.ids)
            told = some_place[order[np.searchsorted(relation.ids, own, sorter=order)]]
            yield pa.record_batch({
                "chunk": pa.array([row["chunk"]], pa.int64()), "places": [_pack(np.diff(relation.places, prepend=0))],
                "codes": [_pack(relation.codes)], "ids": [relation.ids.tobytes()],
                "told_places": [told.tobytes()], "told_counts": [totals.tobytes()]})
    return run


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        places, codes = np.cumsum(_unpack(row["places"]), dtype=np.int32), _unpack(row["codes"])
        words = zstandard.decompress(row["words"]).decode().split(" ")
        for told in row["told"]:
            counts, n = np.frombuffer(told["told_counts"], np.int64), told["length"]
            starts = np.searchsorted(places, np.frombuffer(told["told_places"], np.int32))
            phrases = [" ".join([words[c] for c in codes[at : at + n].tolist()]) for at in starts.tolist()]
            yield pa.record_batch({"lang": pa.array([row["lang"]] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()),
                                   "length": pa.array([n] * len(phrases), pa.int32()), "count": counts})


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5,
                     chunk_chars: int = CHUNK_CHARS) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words that occur at least ``least`` times in their language.

    Returns them as ``lang``, ``phrase``, ``length`` and ``count``, and the number of words
    of each language as ``lang`` and ``n``.  See :func:`collocations` for the texts.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = stored(texts.mapInArrow(_chunks(chunk_chars), RELATION + ", lang string, n_words long, words binary"), "words")
    totals = words.groupBy("lang").agg(F.sum("n_words").alias("n"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(buckets, (words.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS)
    relation, told = words.select("chunk", "places", "codes", "ids"), []
    for length in range(1, longest + 1):
        counts = relation.mapInArrow(_counted(length, buckets), COUNTS)
        replies = counts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_frequent(least), REPLY)
        each = replies.groupBy("chunk").agg(F.collect_list(F.struct("frequent", "own", "totals")).alias("replies"))
        relation = stored(relation.join(each, "chunk").mapInArrow(_kept(length), f"{RELATION}, {TOLD}"), "phrases")
        told.append(relation.select("chunk", F.struct(F.lit(length).alias("length"), "told_places", "told_counts").alias("told")))
        relation = relation.drop("told_places", "told_counts")
    for more in told[1:]:
        told[0] = told[0].union(more)
    told = told[0].where("octet_length(told.told_places) > 0").groupBy("chunk").agg(F.collect_list("told").alias("told"))
    phrases = words.select("chunk", "lang", "places", "codes", "words").join(told, "chunk")
    return stored(phrases.mapInArrow(_spelled, "lang string, phrase string, length int, count long"), "frequent"), totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000,
                 **chunks) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  Texts are cut at
    ``.,;:!?`` and line ends into pieces and these at spaces and tabs into words, A to Z
    read as a to z.  Counts are kept for each language; a null language is ``und``.

    A phrase of 2 to ``longest`` words with ``a`` occurrences, at least ``least``, can be cut
    in two parts with ``l`` and ``r`` occurrences.  Among ``n`` words its score is
    1000 * a * n / (l * r), rounded down, for the cut where that is lowest (of equal cuts
    the first).  A phrase inside a longer one that has at least ``covered`` percent of its
    occurrences is left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, best
    first; ties go to the higher ``a``, then to the phrase that comes first in byte order.
    Repeated rows count each time; null and empty texts have no words; an empty table gives
    an empty result.  Phrases are told apart by 64 bits, so among a billion different ones
    two fall together with a chance of 3 percent.
    """
    phrases, totals = frequent_phrases(docs, least, longest, **chunks)
    counts = phrases.select("lang", "phrase", F.col("count").cast("decimal(19,0)").alias("count"))
    found = phrases.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"),
                                               F.split("phrase", " ").alias("words"))
    cut = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, length - k), ' ')").alias("right"))
    cut = (cut.join(counts.withColumnsRenamed({"phrase": "left", "count": "l"}), ["lang", "left"])
           .join(counts.withColumnsRenamed({"phrase": "right", "count": "r"}), ["lang", "right"]).join(totals, "lang"))
    score = F.expr("cast(1000 * cast(a as decimal(15,0)) * cast(n as decimal(18,0)) as decimal(38,0)) div (l * r)")
    best = cut.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    part = F.expr(f"""flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1),
                      s -> array_join(slice(words, s, m), ' '))))""")
    inside = found.where("length > 2").select("lang", F.explode(part).alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = best.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    rows = alone.select("lang", "phrase", "a", F.col("best.l").cast("long").alias("l"), F.col("best.r").cast("long").alias("r"),
                        "n", F.col("best.score").alias("score"), F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", "part"], ["lang"]):  # first within parts, so that no task sorts a whole language
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
