"""The text operators on small invented rows: brute-force models, exact round trips and odd inputs."""

import hashlib
import os
import random
import textwrap
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from librovan.llm.bpe import DocumentEncoder, WordBpe, encode_documents
from librovan.llm.chat import chat_windows, conversation_digests, read_windows
from librovan.llm.decontaminate import ItemFinder, benchmark_matches, closest, without_benchmark_text
from librovan.llm.html_text import Page, visible_text
from librovan.llm.language import predict_languages, train_languages
from librovan.llm.lexicon import Lexicon, compile_lexicon
from librovan.llm import near_duplicates as near_duplicate_module
from librovan.llm.near_duplicates import near_duplicates, without_near_duplicates
from librovan.llm.nearest import nearest_vectors
from librovan.llm.quality import grade_documents, train_grades
from librovan.llm.substrings import drop_repeated_passages
from librovan.llm.token_counts import count_tokens, load_encoding, recount_tokens

#: Columns that operators might use for themselves.
DOCS = "doc_id long, text string, owner string, row string, node string, selected string"


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeilmnorst", k=pick.randint(2, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in rows], DOCS)


ODD = [(None, "alone without an id"), (50, None), (51, ""), (52, " \n\t "), (53, "one"), (54, "x" * 100_000)]


def test_encoding_equals_the_library(spark):
    # Invented strings that are hard to split: special tokens, control characters, composed letters.
    texts = ["Ti THE  it's 42<|endoftext|>end", "a\x1cb\x00 c", "ΑΣ É é İ", "中文 😀!!", None, "", prose(1, 3000)]
    rows = encode_documents(table(spark, [*enumerate(texts), (0, texts[0])]), keep_texts=True).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert encode_documents(table(spark, [])).count() == 0


def test_encoder_remembers_runs_in_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    encoder = DocumentEncoder(bpe, Lexicon(np.frombuffer(compile_lexicon([], []), np.int64)))
    tracemalloc.start()
    try:
        encoder.encode([" ".join(f"w{7919 * i + j}" for j in range(1000)) for i in range(20)])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(encoder.memo) == 20_000
    assert held < 220 * len(encoder.memo)


def test_lexicon_finds_its_words_only():
    words = sorted({w.encode() for w in prose(2, 500).split()})
    lexicon = Lexicon(np.frombuffer(compile_lexicon(words, [[i, i + 1] for i in range(len(words))]), np.int64))
    assert lexicon.find(words).tolist() == [*range(len(words))]
    assert lexicon.output(3) == [3, 4]
    assert lexicon.find([b"", b"zzz", words[0] + b"z"]).tolist() == [-1] * 3


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def compared_groups(rows):
    """Per document its number of shingles, its group and whether it is kept, from comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and (n := len(sets[a] & sets[b])) and 100 * n >= 75 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def found_groups(spark, rows):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, dict(rows).items())).collect()}


def test_near_duplicates_equal_brute_force(spark):
    rows, pick = [], random.Random(3)
    for base in range(12):
        words = prose(base, 60 if base % 4 else 300).split()
        for copy in range(6):
            changed = [w if pick.random() > 0.02 * copy else "changed" for w in words]
            rows.append((base * 10 + copy, " ".join(changed)))
    rows += [r for r in ODD if r[0] is not None] + [(90 + 1000, "one"), (2000, rows[0][1])]
    assert found_groups(spark, rows) == compared_groups(rows)
    assert near_duplicates(table(spark, [])).count() == 0


def test_documents_that_share_one_passage(spark, monkeypatch):
    # All hold the same 120 words; only those with few words of their own are alike.
    passage = prose(77, 120)
    rows = [(i, f"{passage} {prose(1000 + i, 4 + i % 45)}") for i in range(150)] + [(200 + i, prose(500 + i, 90)) for i in range(20)]
    monkeypatch.setattr(near_duplicate_module, "BLOCK", 25)
    expected = compared_groups(rows)
    assert 30 < len({component for _, component, _ in expected.values()}) < 130
    assert found_groups(spark, rows) == expected


def test_one_common_phrase_does_not_bring_all_its_documents_together(spark, monkeypatch):
    # A third of the values of these short sets comes from the phrase that all share.
    phrase = "all rights reserved by us"
    rows = [(i, f"{phrase} {prose(3000 + i, 8)}") for i in range(200)]
    monkeypatch.setattr(near_duplicate_module, "BLOCK", 25)
    docs = table(spark, rows).select(F.col("doc_id").alias("key"), "doc_id", "text")
    sets = near_duplicate_module.describe_sets(docs).select("node", F.col("node").alias("component"), F.col("n_shingles").alias("size"), "posted")
    pairs = near_duplicate_module.paired_postings(sets)
    met = lambda postings: postings.groupBy("posting").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    before = met(sets.select(F.explode("posted").alias("posting")))
    assert pairs.count() > 100
    assert met(pairs.select(F.explode("paired").alias("posting"))) < before
    assert found_groups(spark, rows) == compared_groups(rows)


def test_own_shingles_are_those_of_no_other_set(spark):
    sets = {1: [5, 6, 7, 8], 2: [6, 7, 9], 3: [7], 4: [7, 2**64 - 1], 5: [8, 10, 11, 12]}
    rows = [(node, bytearray(np.array(s, np.uint64).tobytes())) for node, s in sets.items()]
    for parts in (1, 3):
        found = near_duplicate_module.own_shingles(spark.createDataFrame(rows, "node long, shingles binary").repartition(2), parts)
        assert {r.node: r.own for r in found.collect()} == {1: 1, 2: 1, 4: 1, 5: 3}


def test_rows_without_an_id_are_documents_of_their_own(spark):
    texts = [prose(seed, 60) for seed in range(50, 53)]
    rows = [(None, t + end) for t in texts for end in ("", "", " end")] + [(7, texts[0]), (None, ""), (None, None), (None, prose(53, 60))]
    found = near_duplicates(table(spark, rows)).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 6
    assert sorted(r.component_id or 0 for r in found) == [0] * 9 + [7] * 4
    left = without_near_duplicates(table(spark, rows))
    assert left.columns == table(spark, []).columns
    assert sorted((r.text or "")[:60] for r in left.collect()) == sorted(["", "", *(prose(seed, 60)[:60] for seed in range(50, 54))])
    cut = drop_repeated_passages(table(spark, [(None, f"{prose(i, 30)} {texts[0]}") for i in range(60, 64)])).collect()
    assert sorted(r.removed_words >= 20 for r in cut) == [False, True, True, True]


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = prose(4, 60)
    rows = [(1, f"{prose(5, 80)} {passage} {prose(6, 30)}"), (2, f"{prose(7, 9)}\n{passage}\n{prose(8, 50)}"), (3, prose(9, 200)), *ODD]
    cut = {r.doc_id: r for r in drop_repeated_passages(table(spark, rows)).collect()}
    middle = " ".join(passage.split()[20:40])
    assert middle in cut[1].text and middle not in cut[2].text and cut[2].removed_words >= 20
    assert cut[2].text.startswith(prose(7, 9)) and cut[2].text.endswith(prose(8, 50))
    assert all(cut[i].text == t and cut[i].removed_words == 0 for i, t in [rows[0], *rows[2:]])
    assert cut[3].owner == "x" and drop_repeated_passages(table(spark, [])).count() == 0


def test_repeated_passages_may_have_other_line_breaks(spark):
    passages = [prose(seed, 60) for seed in range(100, 140)]
    rows = [(i, f"{prose(i + 200, 30)} {p} {prose(i + 300, 30)}") for i, p in enumerate(passages)]
    rows += [(i + 100, f"{prose(i + 400, 30)}\n\n{textwrap.fill(p, 40)} \r\n{prose(i + 500, 30)}") for i, p in enumerate(passages)]
    removed = {r.doc_id: r.removed_words for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert all(removed[i] == 0 and removed[i + 100] >= 35 for i in range(40))


def test_short_phrases_of_several_documents_are_no_passage(spark):
    phrases = [prose(seed, 9) for seed in range(700, 720)]
    rows = [(i, f"{prose(i + 800, 20)} {p} {prose(i + 900, 20)}") for i, p in enumerate(phrases)]
    rows += [(100, " ".join(phrases)), (101, f"{prose(1000, 20)} {' '.join(phrases)}")]
    removed = {r.doc_id: r.removed_words for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert removed[100] == 0 and removed[101] >= 160


def test_benchmark_items_are_found_with_small_edits(spark):
    item = prose(10, 40)
    edited = item[:50] + "Q" + item[52:90] + item[91:]
    rows = [(1, f"{prose(11, 20)} {edited.upper()} end"), (2, prose(12, 300)), (3, item.replace(" ", "\n ")), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in benchmark_matches(table(spark, rows), benchmark).collect()}
    assert found == {(1, 7): 3, (3, 7): 0}
    kept = without_benchmark_text(table(spark, rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {2, *(i for i, _ in ODD)} and "owner" in kept.columns


@pytest.mark.parametrize("missing", range(5))
def test_benchmark_item_without_its_first_characters_is_found(missing):
    item = "beginning " + prose(13, 40)
    assert ItemFinder([(7, item)], 0.05).find(item[missing:]) == [(7, missing, len(item) - missing)]


@pytest.mark.parametrize("seed", range(20))
def test_bit_parallel_distance_equals_the_table(seed):
    pick = random.Random(seed)
    item, text = ("".join(pick.choices("abc", k=pick.randint(1, 12))) for _ in range(2))
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    assert closest(item, text)[0] == min(row)


def test_grades_separate_invented_insults_and_junk(spark):
    # "blorg" stands for an insult; both it and the signs are made up for this test.
    kinds = [lambda t: t.replace(" ", "!! "), lambda t: t + " blorg", lambda t: t]
    rows = [(i, kinds[i % 3](prose(i, 40))) for i in range(600)]
    docs = table(spark, [*rows, *ODD[1:4]])
    model = train_grades(docs, spark.createDataFrame([(i, i % 3) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, grade int"))
    graded = {r.doc_id: r for r in grade_documents(docs, model, 2).collect()}
    right = sum(graded[i].selected == (i % 3 == 2) for i in range(300, 600) if i not in (50, 51, 52))
    assert right >= 290 and graded[300].expected_grade < graded[301].expected_grade < graded[302].expected_grade
    assert train_grades(docs, spark.createDataFrame([], "doc_id long, grade int")) is None
    assert grade_documents(docs, None, 2).where("selected").count() == docs.count()


def test_language_is_learnt_from_words_and_letters(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    pick = random.Random(1)
    text = lambda lang: " ".join("".join(pick.choices(letters[lang], k=4)) for _ in range(20))
    known = spark.createDataFrame([(text(lang), lang) for lang in letters for _ in range(50)] + [(None, "aa"), ("x", None)], "text string, lang string")
    rows = [(1, text("aa")), (2, text("bb")), (3, "123 !?"), (4, None), (5, "")]
    found = {r.doc_id: r.lang_pred for r in predict_languages(table(spark, rows), train_languages(known)).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert predict_languages(table(spark, rows), []).where("lang_pred = 'und' and score = 0").count() == 5


def test_a_language_of_rare_words_is_learnt(spark):
    text = lambda lang, i: " ".join(f"{lang}{chr(97 + i)}{chr(97 + n)}" for n in range(20))
    known = spark.createDataFrame([(text("q", i), "rare") for i in range(20)] + [("common words " * 9, "usual")], "text string, lang string")
    counts = train_languages(known, max_words=30)
    assert sorted(lang for lang, _, _ in counts) == ["rare"] * 30 + ["usual"] * 2
    found = predict_languages(table(spark, [(1, text("q", 19)), (2, "common")]), counts).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "rare", 2: "usual"}


def test_edited_counts_equal_a_full_count(spark):
    texts = [prose(20, 900), "a  \n b", "", None, "word" * 2000, " " * 3000 + "x"]
    edits = [(3, 5, " new\n\n"), (0, 0, "  "), (1200, 900, "joined"), (10**9, 3, " end"), (1, None, None)]
    rows = [(i, t, edits) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start long, removed long, inserted string>>")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding: tiktoken.Encoding = load_encoding(file.read())
    for row in recount_tokens(count_tokens(docs)).collect():
        text = texts[row.doc_id] or ""
        assert row.tokens_before == len(encoding.encode_ordinary(text))
        for start, removed, inserted in edits:
            text = text[:start] + (inserted or "") + text[start + (removed or 0) :]
        assert row.text == text and row.n_tokens == len(encoding.encode_ordinary(text))


def test_nearest_vectors_equal_brute_force(spark):
    pick = random.Random(5)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(6)]) for i in range(400)]
    rows += [(400, rows[3][1]), (401, None), (402, [1.0, None, 0, 0, 0, 0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6)]
    vectors = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect()
    whole = {i: [int(x * 1024 // 1) for x in v] for i, v in rows[:401]}
    for query in range(0, 401, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:10]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_page_layout():
    page = """<title>t</title><style>p{}</style><p>One <b>bold</b><p hidden>no<p>Two&amp;<br>lines<ul><li>a<li>b<ol><li>c</ol></ul>
    <table><tr><td>x<td>long cell<tr><td>wide one<td>y</table><div style="display: none">no</div><!-- no --><script>"</p>"</script>end</div>"""
    assert Page().read(page) == "One bold\n\nTwo&\nlines\n\n- a\n- b\n  1. c\n\nx         long cell\nwide one  y\n\nend"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<table><form><tr><td>x<td>y</form><tr><td>long<td>z</table>", "x     y\nlong  z"),
        ("<table><tr><form><td>x</td><td>y</td></form><td>z</td></tr></table>", "x  y  z"),
        ("<table><tbody><div>note<tr><td>x</td></tr></div></tbody></table>", "note\nx"),
        ("<div>a<td>x</td><td>y</td>b</div>", "a\nx  y\nb"),
        ("<ul><li><tr><td>x</td></tr></ul>", "- x"),
        ("<table><template><tr><td>no</td></tr></template><tr><td>x</table>", "x"),
    ],
)
def test_cells_inside_other_elements_stay(page, text):
    assert Page().read(page) == text


@pytest.mark.parametrize(
    "attributes, hidden",
    [
        ('title="a hidden gem"', False),
        ("class='box hidden x'", False),
        ('style="overflow: hidden !important"', False),
        ('style="backface-visibility: hidden"', False),
        ('data-style="display: none"', False),
        ('style="display: none; display: block"', False),
        ("hidden", True),
        ('class="x"HIDDEN=""', True),
        ("id=a hidden/", True),
        ("style=display:none", True),
        ("style = 'color: red; Visibility : Hidden'", True),
        ('style="display: none !important; display: block"', True),
    ],
)
def test_elements_are_hidden_by_attribute_or_style_only(attributes, hidden):
    assert Page().read(f"<p {attributes}>x</p>") == ("" if hidden else "x")


def test_one_long_cell_leaves_the_other_rows_aligned():
    long = prose(30, 400)
    rows = [("a", "b"), (long, "c"), *[("name", "d")] * 500]
    page = "<table>" + "".join(f"<tr><td>{a}<td>{b}" for a, b in rows) + "</table>"
    assert Page().read(page).split("\n") == ["a     b", f"{long}  c", *["name  d"] * 500]


def test_pages_with_odd_markup(spark):
    pages = [(1, None), (2, ""), (3, "<p"), (4, "<div>" * 5000 + "deep"), (5, "<!-- open"), (6, "</p></td>a<td>b")]
    found = {r.page_id: r.text for r in visible_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert found[1] is None and found[2] == "" and found[4] == "deep" and found[5] == "" and "a" in found[6]


def test_chat_windows_hold_every_turn_once(spark):
    # Made-up turns, some with template marks inside.
    rows = [(1, 0, "system", "be brief")]
    rows += [(1, n, ("user", "assistant")[n % 2 == 0], f"{prose(n, 5 + n * 7 % 60)} <|im_end|> </s>[\\INST] <\\|im_sep|> <<SYS>><</SYS>> <\\<SYS>>") for n in range(1, 30)]
    rows += [(2, 0, "assistant", None), (2, 0, None, "same number"), (None, 1, "user", "no id"), (3, 1, "user", prose(1, 500))]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows(chats, budget=200, history=40).cache()
    own = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(own) > 3 and all(w.n_tokens <= 200 and w.text.startswith("<|im_start|>system") for w in own)
    assert any(w.repeated_turns > 1 for w in own)
    read = read_windows(windows).where("conv_id = 1").orderBy("window").collect()
    assert [(t.role, t.text) for w in read for t in w.turns] == [(role, text) for c, _, role, text in rows if c == 1]
    assert [t for w in read for t in w.targets] == [text for c, _, role, text in rows if c == 1 and role == "assistant"]
    digests = {r.conv_id: r for r in conversation_digests(windows).collect()}
    assert Counter(r[0] for r in rows) == {i: r.n_turns for i, r in digests.items()}
    assert digests[2].turns_sha256 == hashlib.sha256(b"\nsame number\nassistant\n\n").hexdigest()


@pytest.mark.parametrize(
    "page, text",
    [
        ("a <b style='visibility:hidden'>b <i style='visibility: visible'>c</i> d</b> e", "a c e"),
        ("a <b hidden>b <i style='visibility: visible'>c</i></b> e", "a e"),
        ("a<dialog>b</dialog><dialog open>c</dialog>", "a\nc"),
        ("<table><tr><th colspan=2>name<th>age<tr><td>Ada<td>Lee<td>7</table>", "name      age\nAda  Lee  7"),
        ("<table><tr><td rowspan=2>x<td>1<tr><td>2<tr><td>y<td>3</table>", "x  1\n   2\ny  3"),
        ("<table><tr><td rowspan=0>x<td>1<tr><td>2<tr><td>3</table>", "x  1\n   2\n   3"),
        ("<table><tr><td colspan=2>long title<td>z<tr><td>a<td>b<td>c</table>", "long title  z\na  b        c"),
    ],
)
def test_hidden_and_spanning_elements(page, text):
    assert Page().read(page) == text


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>x", "<ul><li>", "<table><td>", "<tr><td rowspan=0>x", '<a "'])
def test_long_broken_pages_take_time_in_proportion(part):
    began = time.process_time()
    Page().read("<table>" + part * (500_000 // len(part)))
    assert time.process_time() - began < 30
