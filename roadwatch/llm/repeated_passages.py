"""Removing passages that repeat anywhere in a corpus, by fixed-block anchors.

Every stretch of ``2 * block - 1`` words holds a whole block of the grid that cuts its
text into blocks.  So if a window of that many words occurs twice, a block of one
occurrence equals a run of words somewhere in the other:

1. The blocks of all texts form the index, and every rolling run of the same length
   probes it.
2. Where a probe hits, the hit is extended: the windows around it are compared in
   full, across all texts at once, and those that occur twice are the repeats.
   Adjoining windows together make up the longest exact repeats.

Hashes travel packed, one small row for each chunk of texts and each bucket of hashes,
each hash once for each chunk.  A passage that fills a third of the corpus therefore costs
its owner no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roadwatch.llm.tables import stored
from roadwatch.llm.words import (
    Words, inside_one_text, mixed, split_words, text_slices, window_hashes, word_hashes)

CHUNK = "chunk long, others binary, sizes binary, texts binary"
HASHES = "bucket int, chunk long, once binary, more binary, anchors binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack runs of whole texts into compressed chunks, named by their first row number."""
    for batch in batches:
        for at, texts in text_slices(batch.column(1), 2_000_000):
            raw = [x.encode() for x in texts.to_pylist()]
            yield pa.record_batch({
                "chunk": batch.column(0).slice(at, 1),
                "others": [_to_bytes(batch.slice(at, len(raw)).select(range(2, batch.num_columns)))],
                "sizes": [np.array([len(x) for x in raw], np.int32).tobytes()],
                "texts": [zstandard.compress(b"".join(raw), 3)],
            })


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _texts(row: dict) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], np.int32), dtype=np.int64)])
    data = zstandard.decompress(row["texts"]) if row["texts"] else b""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _packed(chunk: int, hashes: np.ndarray, anchor: np.ndarray | None, buckets: int, kind) -> pa.RecordBatch:
    """Deal a chunk's hashes into buckets: those seen once, those seen more often, and anchors."""
    values, first, count = np.unique(hashes, return_index=True, return_counts=True)
    home = (mixed(values) % np.uint64(buckets)).astype(np.int64)
    marked = np.isin(values, hashes[anchor]) if anchor is not None else np.zeros(len(values), bool)
    order = np.argsort(home, kind="stable")
    values, count, marked = values[order].astype(kind), count[order], marked[order]
    edges = np.searchsorted(home[order], np.arange(buckets + 1))
    cut = [(b, values[lo:hi], count[lo:hi] > 1, marked[lo:hi])
           for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])) if hi > lo]
    return pa.record_batch({
        "bucket": pa.array([b for b, *_ in cut], pa.int32()),
        "chunk": pa.array([chunk] * len(cut), pa.int64()),
        "once": pa.array([v[~more].tobytes() for _, v, more, _ in cut], pa.binary()),
        "more": pa.array([v[more].tobytes() for _, v, more, _ in cut], pa.binary()),
        "anchors": pa.array([v[m].tobytes() for _, v, _, m in cut], pa.binary()),
    })


def _probes(block: int, buckets: int):
    """Every rolling run of ``block`` words, with those that are blocks of the grid marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = split_words(_texts(row))
            runs = window_hashes(word_hashes(words), block)
            inside = inside_one_text(words.first, block)
            text = np.repeat(words.first[:-1], np.diff(words.first))[: len(runs)]
            grid = (np.arange(len(runs)) - text) % block == 0
            yield _packed(row["chunk"], runs[inside], grid[inside], buckets, np.uint32)
    return run


def _found_twice(kind, by_anchor: bool):
    """For each bucket, tell every chunk which of its hashes occur twice in the corpus."""
    def answer(held: list[dict]) -> pa.RecordBatch:
        parts = [[np.frombuffer(r[c], kind) for c in ("once", "more", "anchors")] for r in held]
        values, count = np.unique(np.concatenate([x for once, more, _ in parts for x in (once, more, more)]),
                                  return_counts=True)
        values = values[count > 1]
        if by_anchor:
            values = np.intersect1d(values, np.concatenate([a for _, _, a in parts]))
        out = [(r["chunk"], x[np.isin(x, values, assume_unique=True)])
               for r, (once, more, _) in zip(held, parts) for x in [np.concatenate([once, more])]]
        out = [(c, x) for c, x in out if len(x)]
        return pa.record_batch({
            "chunk": pa.array([c for c, _ in out], pa.int64()),
            "found": pa.array([x.astype(kind).tobytes() for _, x in out], pa.binary()),
            "at": pa.array([held[0]["bucket"]] * len(out), pa.int32()),
        })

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


def _matches(hashes: np.ndarray, found: list[dict] | None, buckets: int, kind) -> np.ndarray:
    """Which hashes are among those found in their own bucket."""
    hit = np.zeros(len(hashes), bool)
    if not found:
        return hit
    home, short = (mixed(hashes) % np.uint64(buckets)).astype(np.int64), hashes.astype(kind)
    order = np.argsort(home, kind="stable")
    edges = np.searchsorted(home[order], np.arange(buckets + 1))
    for f in found:
        mine = order[edges[f["at"]] : edges[f["at"] + 1]]
        hit[mine] = np.isin(short[mine], np.frombuffer(f["found"], kind))
    return hit


def _covered(hit: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of ``width`` that starts at a hit."""
    starts = np.flatnonzero(hit)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n), -1)
    return np.cumsum(change)[:n] > 0


def _extended(window: int, block: int, buckets: int):
    """The full windows that hold a hit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = split_words(_texts(row))
            hashes = word_hashes(words)
            hit = _matches(window_hashes(hashes, block), row["replies"], buckets, np.uint32)
            hit &= inside_one_text(words.first, block)
            full = inside_one_text(words.first, window)
            near = _covered(hit[::-1], window - block + 1, len(hit))[::-1][: len(full)] & full
            yield _packed(row["chunk"], window_hashes(hashes, window)[near], None, buckets, np.uint64)
    return run


def _cleaned(window: int, buckets: int, finish: Callable[[Words, pa.Array, np.ndarray, int], dict]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts = _texts(row)
            words = split_words(texts)
            runs = window_hashes(word_hashes(words), window)
            hit = _matches(runs, row["replies"], buckets, np.uint64) & inside_one_text(words.first, window)
            gone = _covered(hit, window, len(words.starts))
            made = [finish(words, texts, gone, t) for t in range(len(texts))]
            others = pa.ipc.open_stream(row["others"]).read_next_batch()
            yield pa.RecordBatch.from_arrays(others.columns + [pa.array([m[k] for m in made]) for k in made[0]],
                                             names=others.schema.names + list(made[0]))
    return run


def _kept_words(words: Words, gone: np.ndarray, t: int) -> bytes:
    lo, hi = words.first[t], words.first[t + 1]
    data = words.data[words.starts[lo] : words.ends[hi - 1]].tobytes() if hi > lo else b""
    kept = data.split()
    return b" ".join([w for w, x in zip(kept, gone[lo:hi].tolist()) if not x] if gone[lo:hi].any() else kept)


def _digest(words: Words, texts: pa.Array, gone: np.ndarray, t: int) -> dict:
    lo, hi = words.first[t], words.first[t + 1]
    return {"n_words": int(hi - lo), "n_removed": int(gone[lo:hi].sum()),
            "kept_sha256": hashlib.sha256(_kept_words(words, gone, t)).hexdigest()}


def _clean_text(words: Words, texts: pa.Array, gone: np.ndarray, t: int) -> dict:
    lo, hi = words.first[t], words.first[t + 1]
    changed = bool(gone[lo:hi].any())
    return {"n_words": int(hi - lo), "n_removed": int(gone[lo:hi].sum()),
            "text": _kept_words(words, gone, t).decode() if changed else texts[t].as_py()}


def remove_repeats(docs: DataFrame, window: int = 35, digest: bool = False) -> DataFrame:
    """Remove each word that lies in a window of words occurring anywhere else in the corpus.

    ``docs`` has ``text`` and any other columns, which are passed on.  ``window`` (odd) is
    the number of consecutive words of one text that must repeat; all occurrences go, the
    first included, and windows are judged on the texts as given.  Returns one row per
    input row with its other columns, then ``n_words``, ``n_removed`` and the remaining
    ``text`` (kept words joined by one space, or the text unchanged if no word went), or
    with ``digest`` its ``kept_sha256`` instead (kept words joined by one space).  Input
    columns with one of these names are replaced.  Null texts become empty ones, texts
    shorter than a window stay whole, and an empty table gives an empty result.

    Each bucket tells windows apart by 64 bits, so with the usual ten million windows in
    a bucket one in a trillion is taken for a repeat by mistake.
    """
    spark = docs.sparkSession
    block, buckets = (window + 1) // 2, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = "kept_sha256" if digest else "text"
    others = docs.drop("text", "n_words", "n_removed", last)
    inner = [f"c{k}" for k in range(len(others.columns))]
    rows = docs.select(F.monotonically_increasing_id().alias("chunk"), F.col("text").cast("string").alias("text"),
                       *[docs[c].alias(name) for c, name in zip(others.columns, inner)])
    chunks = stored(rows.mapInArrow(_chunks, CHUNK), "chunks")

    def reply(sent: DataFrame, kind, by_anchor: bool) -> DataFrame:
        back = (sent.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_found_twice(kind, by_anchor), "chunk long, found binary, at int"))
        each = back.groupBy("chunk").agg(F.collect_list(F.struct("at", "found")).alias("replies"))
        return chunks.join(each, "chunk", "left")

    hits = reply(chunks.mapInArrow(_probes(block, buckets), HASHES), np.uint32, True)
    repeats = reply(hits.mapInArrow(_extended(window, block, buckets), HASHES), np.uint64, False)
    made = StructType([StructField(name, field.dataType) for name, field in zip(inner, others.schema)])
    made = made.add("n_words", "long").add("n_removed", "long").add(last, "string")
    found = repeats.mapInArrow(_cleaned(window, buckets, _digest if digest else _clean_text), made)
    return found.toDF(*others.columns, "n_words", "n_removed", last)
