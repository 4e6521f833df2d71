"""URL filters: rules for hosts and paths, found through a cascade of Bloom filters.

A url may fall under any rule made of an ending of its host and a beginning of its path.
These possible rules of all urls are the keys that will ever be asked for, and the cascade
answers exactly for them:

1. The first filter holds the listed rules.  Some other keys pass it by mistake.
2. The second one holds those mistakes, and lets some listed rules pass by mistake; the
   third one holds these, and so on until a filter makes no mistake.

The number of the first filter that refuses a key tells on which side the key is.  The
filters take a few bytes a rule, however many urls there are, so every task gets them
whole and no url is joined with the rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored
from roadwatch.llm.words import mixed

MOST_RULES = 100_000_000  # about 600 MB of filters in every task
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEP = np.uint64(0x9E3779B97F4A7C15)


class BloomFilter(NamedTuple):
    """Bits set at ``steps`` places for each key; ``seed`` makes the filters of a cascade differ."""

    words: np.ndarray
    steps: int
    seed: int

    def holds(self, keys: Sequence[str]) -> np.ndarray:
        """Whether each key is, or by mistake seems to be, in the filter."""
        places = key_places(keys, 64 * len(self.words), self.steps, self.seed)
        return (self.words[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).all(axis=1)


def key_places(keys: Sequence[str], bits: int, steps: int, seed: int) -> np.ndarray:
    """The places of each key in a filter of so many bits, one row a key."""
    hashes = np.array([xxhash.xxh3_64_intdigest(k.encode(), seed) for k in keys], np.uint64)
    return mixed(hashes[:, None] + np.arange(steps, dtype=np.uint64) * _STEP) % np.uint64(bits)


def bloom_filter(keys: DataFrame, rate: float, seed: int) -> BloomFilter:
    """Build a filter of ``keys`` (column ``key``) that holds about the share ``rate`` of other keys too."""
    steps = max(1, round(-math.log2(rate)))
    words = math.ceil(max(64, 1.45 * steps * keys.count()) / 64)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = key_places(batch.column(0).to_pylist(), 64 * words, steps, seed).ravel()
            yield pa.record_batch({"word": (places >> np.uint64(6)).astype(np.int64),
                                   "bits": (np.uint64(1) << (places & np.uint64(63))).view(np.int64)})

    made = keys.select("key").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    made = made.toPandas()
    filled = np.zeros(words, np.uint64)
    filled[made["word"].to_numpy(np.int64)] = made["bits"].to_numpy(np.int64).view(np.uint64)
    return BloomFilter(filled, steps, seed)


def listed(cascade: Sequence[BloomFilter], keys: Sequence[str]) -> np.ndarray:
    """Which keys are listed: exact for all keys that the cascade was built over."""
    answer, left = np.full(len(keys), len(cascade) % 2 == 1), np.arange(len(keys))
    for number, level in enumerate(cascade):
        held = level.holds([keys[k] for k in left.tolist()]) if len(left) else np.zeros(0, bool)
        answer[left[~held]] = number % 2 == 1
        left = left[held]
    return answer


class Shape(NamedTuple):
    """Which keys can be rules at all: the longest host, and the lengths of the paths."""

    host: int
    paths: tuple[int, ...]

    def keys(self, host: str, path: str) -> list[str]:
        """The possible rules of a url, longest first, of equally long ones that with the longer host."""
        ends, at = [], max(0, len(host) - self.host)
        if at:
            at = host.find(".", at - 1) + 1 or len(host)
        while at < len(host):
            ends.append(host[at:])
            at = host.find(".", at) + 1 or len(host)
        made = [(len(end) + n, len(end), end + path[:n]) for end in ends for n in self.paths if n <= len(path)]
        return [key for _, _, key in sorted(made, reverse=True)]


def _asked(batch: pa.RecordBatch, shape: Shape) -> tuple[list[str], np.ndarray]:
    """All keys of a batch of urls, blocking and allowing form by turns, and the url of each."""
    keys, owner = [], []
    for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
        for key in shape.keys(host, path):
            keys += ["block " + key, "allow " + key]
            owner += [row, row]
    return keys, np.array(owner, np.int64)


def _passing(first: BloomFilter, shape: Shape):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(set(_asked(batch, shape)[0]))
            yield pa.record_batch({"key": pa.array(keys, pa.string()).filter(pa.array(first.holds(keys)))})
    return run


def build_cascade(rules: DataFrame, urls: DataFrame, shape: Shape, rate: float) -> list[BloomFilter]:
    """Filters that tell ``rules`` (column ``key``) from all other keys of ``urls`` (host, path)."""
    cascade = [bloom_filter(rules, rate, 0)]
    passing = urls.select("host", "path").mapInArrow(_passing(cascade[0], shape), "key string").distinct()
    own, other = rules, stored(passing.join(rules, "key", "left_anti"), "mistakes")
    while not other.isEmpty():
        level = bloom_filter(other, 0.5, len(cascade))
        cascade.append(level)

        def mistaken(batches: Iterator[pa.RecordBatch], level: BloomFilter = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(level.holds(batch.column(0).to_pylist())))

        own, other = other, stored(own.select("key").mapInArrow(mistaken, "key string"), "mistakes")
    return cascade


def _judge(cascade: list[BloomFilter], shape: Shape, otherwise: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner = _asked(batch, shape)
            rules: list[str | None] = [None] * batch.num_rows
            verdicts = [otherwise] * batch.num_rows
            for k in np.flatnonzero(listed(cascade, keys))[::-1].tolist():  # the longest comes last and stays
                verdicts[owner[k]], rules[owner[k]] = keys[k].split(" ", 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                [*batch.schema.names, "rule", "verdict"])
    return run


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", rate: float | None = None) -> DataFrame:
    """Judge every url by the longest rule that fits it.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``rule`` (a host in small letters
    with the beginning of a path, such as ``example.net/en/``) and ``verdict`` (block or
    allow); other columns are ignored.  A rule fits its host and all subdomains, for paths
    that start with its own.  Returns one row per page: ``page_id``, ``host`` (from the
    first ``://`` to the next ``/``, ``?`` or ``#``, A to Z as a to z), ``path`` (from there
    to the next ``?`` or ``#``), ``rule`` and ``verdict``.

    Where no rule fits, the rule is null and the verdict ``otherwise``.  Urls that are null
    or without ``://`` have an empty host and path, and no rule fits them.  Repeated rows
    are each judged; a rule given with both verdicts blocks; null rules and those without
    a host are left out.  Empty tables are allowed on either side.

    ``rate`` is the share of other keys that may pass the first filter.  By default it falls
    with the number of pages, so that about as many mistakes as rules remain.
    """
    found = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = pages.select("page_id", F.translate(F.regexp_extract(url, found, 1), _CAPITALS, _SMALL).alias("host"),
                        F.regexp_extract(url, found, 2).alias("path"))
    rules = rules.select(F.col("rule").cast("string").alias("rule"), "verdict").where(
        "instr(rule, '/') <> 1 and rule <> '' and verdict in ('block', 'allow')")
    host = F.length(F.substring_index("rule", "/", 1))
    keys = stored(rules.select(F.concat_ws(" ", "verdict", "rule").alias("key"), host.alias("host"),
                               (F.length("rule") - host).alias("path")).distinct(), "rules")
    count, longest = keys.agg(F.count(F.lit(1)), F.max("host")).first()
    if count > MOST_RULES:
        raise ValueError(f"{count} rules; split them and judge the urls by one part after the other")
    shape = Shape(longest or 0, tuple(r["path"] for r in keys.select("path").distinct().collect()))
    rate = rate or min(0.5, max(1, count) / (16 * max(1, pages.count())))
    cascade = build_cascade(keys.select("key"), urls, shape, rate)
    columns = urls.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    return urls.mapInArrow(_judge(cascade, shape, otherwise), f"{columns}, rule string, verdict string")
