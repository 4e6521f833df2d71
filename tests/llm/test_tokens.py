"""Token counts and encodings against the tokenizer libraries, on invented texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadwatch.llm.token_counts import count_tokens
from roadwatch.llm.vocabulary import vocabulary_file
from roadwatch.llm.word_encoding import encode_texts

PARTS = [" ", "  ", "\n", "\t", "a", "the", "Word", "WORD.", "end,", "wow!", "Ünï", "▁", "<s>", "<unk>", "<|endoftext|>",
         "<|ENDOFTEXT|>", "don't", "I'LL", "ΑΣ", "ΑΣ.", "́", "İ", "ß", "😀", "　", "\x00", "中文", "123", "...", "가", "x" * 300]


@pytest.fixture(scope="module")
def texts(spark):
    pick = random.Random(8)
    made = [None, "", " ", "   "] + ["".join(pick.choices(PARTS, k=pick.randint(1, 40))) for _ in range(1500)]
    made.append(" ".join(pick.choices(PARTS, k=50_000)))
    return made, spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").selectExpr("*", "1 as n_tokens")


def test_counts_equal_the_library(texts):
    made, table = texts
    model = vocabulary_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(table, model).collect()}
    counts = [len(library.encode(t or "")) for t in made]
    assert got == {k: (len((t or "").encode()), n, n > 4096) for k, (t, n) in enumerate(zip(made, counts))}


def test_ids_and_decoded_texts_equal_the_library(texts):
    made, table = texts
    model = vocabulary_file("word_bpe_49k.json")
    library = Tokenizer.from_str(model.decode())
    whole = {r.doc_id: r for r in encode_texts(table, model).collect()}
    short = {r.doc_id: r for r in encode_texts(table, model, digest=True).collect()}
    for k, text in enumerate(made):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (whole[k].ids, whole[k].decoded, whole[k].n_tokens) == (ids, decoded, len(ids))
        assert short[k].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert short[k].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, vocabulary_file("piece_bpe_32k.model")).count() == 0
    assert encode_texts(none, vocabulary_file("word_bpe_49k.json")).count() == 0
