"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

For a tokenizer that drops white space and never joins characters across it, a text's
ids are those of its words, one after the other.  Each task splits its texts into words,
encodes each distinct word once, and joins the ids back by position.  Decoding joins
every id to its piece in the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MOST_WORDS = 250_000


class WordTable(dict):
    """Maps each distinct word to a pair of texts: its ids and its pieces, joined by spaces.

    It starts anew after ``MOST_WORDS`` words, which bounds its memory; words that come
    again are then encoded again.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        described = json.loads(model)
        described["truncation"] = described["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(described))
        if described["decoder"] is not None or described["post_processor"] is not None:
            raise ValueError("this tokenizer changes pieces when it joins them")
        if self.tokenizer.encode("Ab.").ids != [i for part in ("ab", ".") for i in self.tokenizer.encode(part).ids]:
            raise ValueError("this tokenizer tells capitals apart or joins letters with signs")
        self.pieces = {i: piece for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def __missing__(self, word: str) -> tuple[str, str]:
        body, end = word[:-1], word[-1:]
        lower = word.lower()
        if end in {".", ",", "!"} and body.isalpha():  # the tokenizer parts letters from signs
            entry = tuple(" ".join(both) for both in zip(self[body], self[end]))
        elif lower != word and word.isalpha() and "Σ" not in word:  # a last sigma has its own small form
            entry = self[lower]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            entry = (" ".join(map(str, ids)), " ".join([self.pieces[i] for i in ids]))
        self[word] = entry
        return entry

    def encode(self, text: str) -> tuple[str, str]:
        """The ids of a whole text, joined by spaces, and the text that they decode to."""
        if len(self) > MOST_WORDS:
            self.clear()
        ids, pieces = zip(*map(self.__getitem__, text.split(" ")))
        return " ".join(filter(None, ids)), " ".join(filter(None, pieces))


def _count(ids: str) -> int:
    return ids.count(" ") + 1 if ids else 0


def _digest(ids: str, decoded: str) -> dict:
    return {"n_tokens": _count(ids), "ids_sha256": hashlib.sha256(ids.encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest()}


def _whole(ids: str, decoded: str) -> dict:
    return {"n_tokens": _count(ids), "ids": np.array(ids.split(), np.int32), "decoded": decoded}


def _encoder(model: bytes, result: Callable[[str, str], dict], rows: int = 100):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = [result(*table.encode(text or "")) for text in part.column(1).to_pylist()]
                columns = {name: [m[name] for m in made] for name in made[0]}
                if "ids" in columns:
                    columns["ids"] = pa.array(columns["ids"], pa.list_(pa.int32()))
                others = {name: part.column(name) for name in part.schema.names[2:]}
                yield pa.record_batch({"doc_id": part.column(0), **others, **columns})
    return run


def encode_texts(docs: DataFrame, model: bytes, digest: bool = False, position: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``model`` is a
    tokenizer file (JSON) whose normalizer and split drop white space.  Returns one row
    per input row: ``doc_id``, the column of longs named by ``position`` if there is one,
    ``n_tokens``, and either ``ids`` and ``decoded``, or with
    ``digest`` ``ids_sha256`` (decimal ids joined by one space) and ``decoded_sha256``.
    Null texts count as empty and have no tokens; special strings inside a text become
    their special ids; an empty table gives an empty result.
    """
    columns = "ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>, decoded string"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if position:
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col(position).cast("long").alias("position"))
    placed = "position long, " if position else ""
    return texts.mapInArrow(_encoder(model, _digest if digest else _whole),
                            f"doc_id long, {placed}n_tokens long, {columns}")
