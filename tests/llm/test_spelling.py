"""Spelling variants against a comparison of all word pairs."""

import random
import re
from collections import Counter

from librovan.llm import spelling
from librovan.llm.spelling import spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compare_all(texts):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = {w: n for w, n in Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t)).items() if n >= 3 and len(w) >= 5}
    best, form = {w: [o for o in counts if near(w, o)] for w in counts}, {}
    for word, others in best.items():
        top = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = top if top and counts[top] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(best[word]), counts.get(form[word])))
    return rows


def invented_texts():
    """Texts of made-up words over few letters, so that many are near, tied or have equal letter counts."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abqrÀàñ", k=pick.randint(4, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(400)], k=900)) for _ in range(12)]
    long = "o" * 40
    return [*texts, None, "", "tiny " * 9, f"{long} {long}x {'x' + long} {long[1:]} " * 3, f"{long} " * 9, "aaaaa'bbbbb×bbbbb÷ÀÉ " * 3]


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = invented_texts()
    docs = spark.createDataFrame([(i // 2, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string")
    expected = compare_all(texts)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == expected
    # Small groups and chunks: the trie is split deeper, and its search in pieces.
    monkeypatch.setattr(spelling, "GROUP_WORDS", 9)
    monkeypatch.setattr(spelling, "CHUNK", 50)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
