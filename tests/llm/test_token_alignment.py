"""Aligned tokens against a plain two-pointer walk over the same ids."""

import hashlib
import os
import random
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from librovan.llm.common import stored
from librovan.llm.token_alignment import FEW_ROWS, align_tokens, ranks_in

# Invented texts with gaps, control characters and marks that vocabularies treat specially.
TEXTS = [
    None, "", " ", "x", "  two  gaps ", "a\n b\t c", "naïve ﬁne　é", "<s> <|endoftext|> </s>", "a\x00b", "cannot▁be restored", "wörd " * 400,
    "It's the same 12345 words, it's the same!", "It's the same 12345 words, it's the same!", "z" * 20_000,
]


def walk(text, first, second):
    """(n_a, n_b, groups, Counter of linked id pairs) of one text."""
    a = first.encode(" " + text, add_special_tokens=False) if text else None
    b = second.encode(text or "")
    spans, ends = [], []
    for i in b:
        spans.append(bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
    if not text or b"".join(spans) != (" " + text).encode():
        return 0, 0, "", Counter()
    owner = {c: i for i, c in enumerate(byte_letters())}
    bytes_a = [bytes(owner[c] for c in t) for t in a.tokens]
    for parts in (bytes_a, spans):
        ends.append(np.cumsum([len(p) for p in parts]).tolist())
    links, groups, start = Counter(), [], (0, 0)
    for i, end in enumerate(ends[0]):
        links.update((a.ids[i], b[j]) for j, other in enumerate(ends[1]) if other > end - len(bytes_a[i]) and other - len(spans[j]) < end)
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a.ids, b), start, stop)))
        start = stop
    return len(a.ids), len(b), ";".join(groups), links


def byte_letters():
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(others)) for b in range(256)]


def test_alignment_equals_a_walk(spark):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([*[(i, t, 1) for i, t in enumerate(TEXTS)], (None, "x", 2)], "doc_id long, text string, pairs int")
    rows = {r.doc_id: r for r in align_tokens(docs.repartition(3), keep_groups=True).collect()}
    texts = [*TEXTS, "x"]
    walks = [walk(t, first, second) for t in texts]
    held = Counter(pair for *_, links in walks for pair in links)
    most = Counter()
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    assert len(rows) == len(texts)
    for doc_id, (n_a, n_b, groups, links) in zip([*range(len(TEXTS)), None], walks):
        row = rows[doc_id]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0) and row.n_links == links.total()
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(held[p] * n for p, n in links.items())
        assert row.n_best == sum(n for p, n in links.items() if held[p] == most[p[0]])


def test_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_galloping_search():
    pick = np.random.default_rng(3)
    for size in (1, 2, 7, 300):
        for _ in range(50):
            longer, values = np.unique(pick.integers(0, 400, size)), np.unique(pick.integers(-5, 410, size))
            assert ranks_in(longer, values).tolist() == np.searchsorted(longer, values).tolist()


def test_very_different_densities():
    longer = np.array([*range(1000), 10**9])
    values = np.array([random.Random(1).randrange(1000), 10**9 - 1, 10**9, 10**9 + 1])
    assert ranks_in(longer, values).tolist() == np.searchsorted(longer, values).tolist()


def test_files_hold_few_blocks_together(spark):
    rows = stored(spark, spark.range(0, 10, 1, 1), "few", FEW_ROWS)
    (file,) = [pq.ParquetFile(urlparse(name).path) for name in rows.inputFiles()]
    assert [file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)] == [4, 4, 2]
    assert rows.count() == 10
