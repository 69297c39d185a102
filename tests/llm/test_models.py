"""Trained and parsing operators: plain versions, held-out accuracy, round trips."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scorewright.llm import queries
from scorewright.llm.compression import drawn_blocks, fit, quality_score
from scorewright.llm.decontamination import edit_distance, find_leaks, without_leaks
from scorewright.llm.html_text import main_text
from scorewright.llm.quality_rules import judge_documents, statistics, train_trees
from scorewright.llm.token_counts import count_tokens
from scorewright.llm.url_filters import judge_urls, page_links, usual_address
from scorewright.tables import read_table

ODD = [None, "", " \n ", "one", "a b c a b c a b c d", "x\nx\n x\n\nx", "é#*  $\t|<>&%ü", "w " * 3000]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_statistics_equal_plain_counts(spark):
    for r in statistics(docs_of(spark, ODD)).collect():
        text = ODD[r.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(3)} \
            if len(runs) < 100 else set(range(len(words)))
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(often))


def test_trees_are_monotonic():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (x[:, 0] + np.sin(9 * x[:, 1]) + 0.5 * rng.standard_normal(3000) < 1).astype(float)
    trees = train_trees(x, y, [-1, 0, 0])
    grid = np.column_stack([np.tile(np.linspace(0, 1, 50), 40), np.repeat(rng.random(40), 50),
                            np.repeat(rng.random(40), 50)])
    assert np.all(np.diff(trees.score(grid).reshape(40, 50), axis=1) <= 1e-12)
    assert np.mean((trees.score(x) > 0.5) == y) > 0.75


def accuracy(rows, labels, of):
    pairs = [(of(r), labels[r.doc_id]) for r in rows if r.doc_id in labels]
    return np.mean([a == b for a, b in pairs]), np.mean([a for a, b in pairs if b])


def test_trees_and_compression_agree_with_unseen_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    unseen = {r.doc_id: bool(r.quality) for r in labels.where(queries.held_out()).collect()}
    judged = judge_documents(docs, labels.where(~queries.held_out()))
    right, kept = accuracy(judged.where("not base_failed").collect(), unseen, lambda r: r.kept)
    assert right > 0.95 and kept > 0.98
    scored = docs.select("doc_id", quality_score("text", queries.quality_model(
        spark, folder)).alias("score")).collect()
    right, kept = accuracy(scored, unseen, lambda r: r.score >= 0.3)
    assert right > 0.97 and kept > 0.99
    assert all(0 <= r.score <= 1 for r in scored)


def test_few_or_no_labels(spark):
    docs = docs_of(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_documents(docs, none).where("kept").count() == 0
    # Without labels of both kinds, all texts have the same score; so they do without documents.
    good = docs.select("doc_id", F.lit(1).alias("label"))
    for given, labels, least, most in ((docs, good, 0.5, 1), (docs, none, 0.5, 0.5),
                                       (docs.limit(0), good, 0.5, 0.5)):
        model = fit(given, labels.toDF("doc_id", "label"))
        scores = {r[0] for r in docs.select(quality_score("text", model)).collect()}
        assert len(scores) == 1 and least <= scores.pop() <= most
    some = docs_of(spark, [*ODD, *(f"text {i}" for i in range(40))])
    small = fit(some, some.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("label")))
    assert all(0 <= r[0] <= 1 for r in docs.select(quality_score("text", small)).collect())


def test_repeated_documents_count_once_in_a_fit(spark):
    texts = [f"text {i} " * (i % 7 + 1) for i in range(60)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("label"))
    often = docs.union(docs.where("doc_id < 3").join(spark.range(50).select("id")).drop("id"))
    assert fit(often, labels) == fit(docs, labels)
    quality = labels.withColumnRenamed("label", "quality")
    once = {r.doc_id: r.score for r in judge_documents(docs, quality).collect()}
    assert {r.doc_id: r.score for r in judge_documents(often, quality).collect()} == once


def test_token_counts_equal_the_library_and_are_kept(spark, scratch):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = docs_of(spark, [*ODD, "<s> </s>", "one"])
    for texts, stored in ((docs, 8), (docs, 8), (docs_of(spark, ["new", "one"]), 9)):
        got = {r.doc_id: (r.n_bytes, r.n_tokens)
               for r in count_tokens(texts, path, scratch).collect()}
        assert got == {r.doc_id: (len((r.text or "").encode()), len(model.encode(r.text or "")))
                       for r in texts.collect()}
        assert spark.read.parquet(scratch).count() == stored


def test_edit_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(70))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert edit_distance(a, b) == row[-1]


def test_changed_items_are_found(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [text(rng.randrange(10, 60)) for _ in range(40)]
    rows = []
    for i in range(400):
        item = list(items[i % 40])
        for _ in range(len(item) // 5):
            item[rng.randrange(len(item))] = "new"
        rows.append(" ".join(text(30) + item + text(30)).upper())
    rows += [" ".join(text(200)) for _ in range(100)] + [None, "", "w1"]
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [
        (98, None), (99, "too short")], "item_id long, text string")
    docs = docs_of(spark, rows)
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert found <= {(i, i % 40) for i in range(400)} and len(found) >= 0.97 * 400
    assert without_leaks(docs, bench).count() == len(rows) - len(found)
    assert find_leaks(docs, bench.limit(0)).count() == 0 and find_leaks(docs.limit(0), bench).count() == 0


def test_items_with_words_left_out_or_put_in_are_found(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items, rows = [text(n) for n in (8, 10, 20, 40) for _ in range(10)], []
    for i in range(240):
        item = list(items[i % 40])
        for _ in range(len(item) // 5):
            at = rng.randrange(len(item))
            item[at:at + 1] = [[], [item[at], "new"], ["new"]][i // 40 % 3]
        rows.append(" ".join(item if i < 120 else text(30) + item + text(30)))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                  "item_id long, text string")
    found = find_leaks(docs_of(spark, rows), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 40) for i in range(240)]
    assert all(r.edits <= len(items[r.item_id]) // 5 for r in found)
    exact = find_leaks(docs_of(spark, [" ".join(["a", *items[9], "b"])]), bench).collect()
    assert [tuple(r) for r in exact] == [(0, 9, 1, 9, 0)]


def test_short_items_and_scripts_without_spaces(spark):
    items = ["What is the capital of Peru?", "中国的首都是哪一个城市？", "日本語", "ประเทศไทยมีกี่จังหวัด", "Peru",
             "what is the capital of peru", "𠀀𠀁"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = docs_of(spark, ["So: what is the capital of Peru", "what is the capital of", "peru x Peru",
                           "问：中国的首都是哪个城市。", "abc日本語x", "日本", "語", "คำถาม ประเทศไทยมีกี่จังหวัด", "é𠀀𠀁"])
    found = sorted((r.doc_id, r.item_id, r.start, r.end, r.edits)
                   for r in find_leaks(docs, bench).collect())
    assert found == [(0, 0, 1, 7, 0), (0, 4, 6, 7, 0), (0, 5, 1, 7, 0), (2, 4, 0, 1, 0),
                     (3, 1, 1, 11, 1), (4, 2, 1, 4, 0), (7, 3, 5, 26, 0), (8, 6, 1, 3, 0)]


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header>
      <nav><ul><li><a>Menu</a></li></ul></nav><div class="cookie-notice">Accept</div>
      <article><h1>Head &amp; more</h1><p>First <b>long</b>\n paragraph&nbsp;of text<br>goes on.
      <p>No.<script>var a = "</p>";</script></p><div id="comments"><p>Nice!</p></div>
      <form>Mail <input></form></article><aside>Side</aside><footer>End</footer></body></html>"""
    assert main_text(page) == "Head & more\n\nFirst long paragraph of text goes on.\n\nNo."
    long = "Some words of a real paragraph, long enough. " * 3
    plain = f"<div><a>x</a> <a>y</a></div><h2>Head</h2><p>{long}</p><p>ok</p><p>{long}</p><a>z</a>"
    assert main_text(plain).startswith("Head\n\nSome") and "\n\nok\n\n" in main_text(plain)
    assert [main_text(x) for x in (None, "", "<p>", "a < b", "<b>x")] == ["", "", "", "a < b", "x"]


def test_main_text_keeps_all_blocks_of_its_container():
    texts = [f"{i} " + "word " * (600 if i == 10 else 60) for i in range(21)] + ["The end."]
    blocks = "".join(f"<p>{t}</p>" for t in texts)
    whole = "\n\n".join(t.strip() for t in texts)
    menu = "<div><a href='/'>Home</a></div><div><a href='/b'>More</a></div>"
    for page in (blocks, f"{menu}<div>{blocks}</div>{menu}", f"<body>{menu}{blocks}{menu}</body>"):
        assert main_text(page) == whole
    articles = f"<article><p>Short.</p></article>{menu}<article>{blocks}</article>"
    assert main_text(articles) == "Short.\n\n" + whole
    teaser = f"<div>{blocks}</div><article><p>{'Teaser ' * 20}</p></article>"
    assert main_text(teaser).startswith(whole)


def test_main_text_inside_layout_elements():
    text = "Some words of a real paragraph, long enough. " * 3
    for start in ('<div class="site has-sidebar">', '<div class="header-fixed"><div id="no-sidebar">',
                  "<form action='/'>", "<head><title>T</title><body>", "<head><title>T</title>"):
        for block in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
            assert main_text(start + block) == text.strip()
    comments = f'<div id="comments"><article><p>{text * 5}</p></article></div>'
    assert main_text(f"<article><p>{text}</p></article>{comments}") == text.strip()
    assert main_text("<head><title>T</title>Words") == "Words"


def test_urls(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/x/", "block"),
                                   ("c.com", "/", "block")], "host string, path string, verdict string")
    urls = {1: "https://A.B.org/x/1?q", 2: "http://b.org/y#z", 3: "http://c.com/1", 4: "http://d.net/2",
            5: "http://e.net/3", 6: None, 7: "nothing", 8: "x://", 9: "http://www.d.net/2.html?utm_source=a",
            10: "http://notb.org", 11: "http://f.net/"}
    html = {4: '<link rel="canonical" href="http://c.com/1">', 5: "<link href='http://b.org/y' rel=canonical>",
            11: '<meta http-equiv="refresh" content="0; url=http://e.net/3">'}
    pages = spark.createDataFrame([(i, u, html.get(i)) for i, u in urls.items()] + [(4, urls[4], None)],
                                  "page_id long, url string, html string")
    rows = judge_urls(pages, rules, page_links(pages)).collect()
    got = {r.page_id: tuple(r[1:]) for r in rows}
    assert len(rows) == len(urls) + 1
    assert got == {
        1: ("a.b.org", "/x/1", "b.org/x/", "block"), 2: ("b.org", "/y", "org/", "allow"),
        3: ("c.com", "/1", "c.com/", "block"), 4: ("d.net", "/2", None, "block"),
        5: ("e.net", "/3", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("www.d.net", "/2.html", None, "block"),
        10: ("notb.org", "", None, "allow"), 11: ("f.net", "/", None, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_usual_address(spark):
    got = spark.createDataFrame([("HTTP://WWW.a.com/b/index.html?utm_source=x&q=1&ref=y#z",)], "u string") \
        .select(usual_address(F.col("u"))).first()[0]
    assert got == "https://a.com/b?q=1"


def test_all_of_a_long_text_can_reach_a_dictionary():
    text = b"".join(bytes([65 + i % 50]) * 512 for i in range(400))
    drawn = drawn_blocks(text, 40)
    assert len(drawn) == 40 and max(text.index(b) for b in drawn) > 20_000
