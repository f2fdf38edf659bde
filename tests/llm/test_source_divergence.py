"""Divergences between sources, against a plain count of every word."""

import random
import re
from collections import Counter, defaultdict

import pytest

from regnest.llm import source_divergence


def plain(rows, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        own = {source: [c[t] for t in kept] for (of, source), c in counts.items() if of == lang}

        def shares(values, kept=kept):
            return [1 + 10**9 * (n + 1) // (sum(values) + len(kept)) for n in values]

        whole = shares([sum(n) for n in zip(*own.values(), strict=True)])
        for source, values in own.items():
            p = shares(values)
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p, shares(other), strict=True)), name.encode())
                     for name, other in own.items() if name != source]
            terms = [(-((a - b) ** 2 // b), t.encode()) for t, n, a, b in zip(kept, values, p, whole, strict=True)
                     if n and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1))


@pytest.mark.parametrize("sources, terms", [(32, 4096), (2, 7)])
def test_divergence_equals_plain_count(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(source_divergence, "SOURCES", sources)
    monkeypatch.setattr(source_divergence, "TERMS", terms)
    rng = random.Random(7)
    words = ["ham", "Spam", "spam", "æble", "ÆBLE", "東京", "x1y", "don't", "co-op", "z" * 300, *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["da", "en"]), f"s{rng.randrange(6)}", " ".join(rng.choices(words, k=rng.randrange(9)))) for _ in range(150)]
    rows += [("en", "s1", "spam " * 5000)] * 3 + [
        (None, None, "lone words"), ("", "a", None), ("fr", "one", "rare"), ("en", "silent", "123 !"), ("en", "silent", ""), ("en", None, "ham ham")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int")
    got = [tuple(r) for r in source_divergence.source_divergence(table, top=5).collect()]
    assert len(got) == len(set(got)) and set(got) == set(plain(rows, 5))
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    import numpy as np

    counts, total = np.array([0, 7, 10**14]), np.array([3 * 10**14])
    assert source_divergence.shares(counts, total, 9).tolist() == [1 + 10**9 * (n + 1) // (3 * 10**14 + 9) for n in counts.tolist()]
