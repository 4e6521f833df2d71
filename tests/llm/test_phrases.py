"""Phrases against a plain count over all texts, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from roadwatch.llm.collocations import collocations


def plain(rows, least, covered, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in often.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                part = (lang, *words[k : k + n])
                longer[part] = max(longer[part], a)
    out = {}
    for p, a in often.items():
        if p not in longer or 100 * longer[p] < covered * a:
            lang, *words = p
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k], total[lang]))
    return sorted((lang, rank, p.decode(), -a, l, r, n, -s) for lang, found in out.items()
                  for rank, (s, a, p, l, r, n) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["a", "b", "C", "dé", "e\x1cf", "É", "x y", "New York", "one two three four five six"]
    gaps = [" ", "  ", "\t", ".", ", ", "\n", "\r\n", " - "]
    made = [("".join(w + pick.choices(gaps, [20, 2, 1, 1, 2, 1, 1, 1])[0] for w in pick.choices(words, k=pick.randint(1, 80))))
            for _ in range(400)]
    rows = [(pick.choice(["en", "en", "de", None, "und"]), text) for text in made]
    return rows + [("en", None), ("en", ""), (None, " ,. "), ("en", "long words " * 30_000), ("de", "y" * 100_000)] + rows[:20]


@pytest.mark.parametrize("least, covered, top, chunk", [(3, 100, 2000, 8_000_000), (20, 60, 15, 3000)])
def test_phrases_equal_a_plain_count(spark, texts, least, covered, top, chunk):
    table = spark.createDataFrame(texts, "lang string, text string").selectExpr("*", "1 as chunk", "2 as rank")
    got = collocations(table, least, covered=covered, top=top, chunk_chars=chunk)
    assert sorted(map(tuple, got.collect())) == plain(texts, least, covered, top)


def test_large_counts_stay_exact(spark):
    # 1000 * a * n passes 64 bits for the tables that this rule is meant for.
    row = spark.sql("select cast(1000 * cast(999999999999 as decimal(15,0)) * cast(99999999999999 as decimal(18,0)) as decimal(38,0))"
                    " div (cast(1234567890123 as decimal(19,0)) * cast(7 as decimal(19,0))) as score").first()
    assert row.score == 1000 * 999999999999 * 99999999999999 // (1234567890123 * 7)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
