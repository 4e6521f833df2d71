"""Token counts of whole texts for a SentencePiece model, with a whole-token shortcut.

No piece of such a vocabulary goes from a word into the space after it, so merges never
cross that border and a text's count is the sum over its pre-tokens: each word with the
spaces before it.  Vocabulary entries that are proven to encode alone as one token count
one without merging anything; the other pre-tokens are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how SentencePiece writes a space inside pieces
MOST_WORDS = 200_000
_PRE_TOKENS = re.compile(" *[^ ]+| +$")


def single_tokens(model: bytes) -> frozenset[str]:
    """The words of the vocabulary that encode, after a space, as exactly one token.

    Fails if the model doesn't add a space before a text or if a piece crosses from a
    word into a following space, because counts of pre-tokens would then not add up.
    """
    sp = SentencePieceProcessor(model_proto=model)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or len(sp.encode("a  a ", out_type=str)) < 3:
        raise ValueError("this model joins words over spaces or drops spaces")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and p.lstrip(SPACE)]
    return frozenset(w for w, ids in zip(words, sp.encode(words)) if len(ids) == 1)


class PreTokenCounts(dict):
    """Tokens of a pre-token, given without its first space; starts anew when it is full."""

    def __init__(self, model: bytes, single: frozenset[str]) -> None:
        self.model, self.single = SentencePieceProcessor(model_proto=model), single
        super().__init__(dict.fromkeys(single, 1))
        self.most = len(single) + MOST_WORDS

    def __missing__(self, word: str) -> int:
        if word.strip(" "):
            count = len(self.model.encode(word))
        else:  # spaces that end a text: the model returns nothing for a text of no characters
            count = len(self.model.encode("a " + word)) - len(self.model.encode("a"))
        self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self) > self.most:
            self.clear()
            self.update(dict.fromkeys(self.single, 1))
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum([self[word[1:]] for word in _PRE_TOKENS.findall(" " + text)])
        return sum(map(self.__getitem__, text.split(" ")))


def _counter(model: bytes, single: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PreTokenCounts(model, single)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                "n_tokens": pa.array([counts.count(text) for text in texts], pa.int64()),
            })
    return run


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Count the tokens of every whole text, without begin, end or other special tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``model`` is a
    SentencePiece model file.  Returns one row per input row: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (n_tokens > limit).  Null texts count as
    empty: no bytes and no tokens.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_counter(model, single_tokens(model)), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
