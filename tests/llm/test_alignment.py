"""Token alignment against the libraries and a plain search for overlaps, on invented texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadwatch.llm.token_alignment import align_tokens, byte_level_pieces, merge_path, overlaps, sentence_pieces
from roadwatch.llm.vocabulary import vocabulary_file

PARTS = [" ", "  ", "\n", "\t", "a", "the", "Word", "unbelievable", "end,", "wow!", "Ünï", "<s>", "<unk>", "<|endoftext|>", "<0x41>",
         "don't", "I'LL", "ΑΣ.", "😀", "\x00", "中文", "123", "...", "가", "x" * 60, "\x1c", "\x85", "\r\n"]
CHANGED = ["▁", "́", "ﬁ", "Ǻ", "　"]  # signs that a tokenizer may write otherwise


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    made = [None, "", " ", "   ", "a", " a", "a ", *CHANGED]
    made += ["".join(pick.choices(PARTS if k % 4 else PARTS + CHANGED, k=pick.randint(1, 60))) for k in range(600)]
    made += [" ".join(pick.choices(PARTS[4:], k=pick.randint(1, 60))) for _ in range(600)]
    return made + made[-5:] + [" ".join(pick.choices(PARTS[4:], k=100_000))]


def plain(texts, first, second):
    """Per text: tokens with their byte ranges, overlaps and groups, by the definition."""
    pieces, out = (byte_level_pieces(first), sentence_pieces(second)), []
    for text in texts:
        raw = (" " + (text or "")).encode()
        ids = (first.encode(raw.decode(), add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(p[k] for k in x) != raw for x, p in zip(ids, pieces)):
            ids = [], []
        (a, b), i, j, links, groups, group = ids, 0, 0, [], [], ([], [])
        end_a, end_b = (np.cumsum([len(p[k]) for k in x]).tolist() for x, p in zip(ids, pieces))
        while i < len(a):
            links.append((a[i], b[j]))
            done_a, done_b = end_a[i] <= end_b[j], end_b[j] <= end_a[i]
            if done_a:
                group[0].append(a[i])
                i += 1
            if done_b:
                group[1].append(b[j])
                j += 1
            if done_a and done_b:
                groups.append("|".join(",".join(map(str, g)) for g in group))
                group = ([], [])
        out.append((len(a), len(b), groups, links))
    return out


def test_alignment_equals_the_definition(spark, texts):
    files = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_str(files[0].decode()), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    found = plain(texts, first, second)
    count = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = [(k // 2, a, b, len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "")
            for k, (a, b, groups, links) in enumerate(found)]
    table = spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = align_tokens(table.selectExpr("*", "1 as run", "2 as n_a").repartition(5), *files)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert sum(w[1] > 0 for w in want) > 1000


@pytest.mark.parametrize("pieces", [1, 2, 7, 50])
def test_pieces_take_equal_work(pieces):
    random_ = np.random.default_rng(pieces)
    a, b = (np.unique(random_.integers(1, 2000 * k, 900)) for k in (1, 3))
    cuts = merge_path(a, b, pieces)
    work = [i + j for i, j in cuts]
    assert np.ptp(np.diff(work)) <= 3 and work[-1] == len(a) + len(b)
    a, b = np.append(a, 9000), np.append(b, 9000)
    assert all(np.array_equal(x, y) for x, y in zip(overlaps(a, b, 10_000), overlaps(a, b, 13)))


def test_empty_table(spark):
    files = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
