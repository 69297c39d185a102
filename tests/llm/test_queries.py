"""The corpus jobs over whole tables, odd ones included, against plain versions."""

import hashlib
import os
import re
import time
from collections import Counter

import pytest

from scorewright.llm import queries
from scorewright.llm.html_text import main_text
from scorewright.llm.token_counts import count_tokens
from scorewright.llm.url_filters import judge_urls, page_links
from scorewright.tables import read_table


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture()
def docs(spark, folder):
    return [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def same(frame, columns, want):
    assert Counter(map(tuple, frame.select(*columns).collect())) == Counter(want)


def test_token_counts(spark, folder, docs):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in docs]
    same(queries.token_counts(spark, folder), ["doc_id", "n_bytes", "n_tokens", "over_limit"],
         [(*row, row[2] > 4096) for row in counts])


def test_url_verdicts(spark, folder):
    def plain(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in queries.URL_RULES
                if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, None))

    got = queries.url_verdicts(spark, folder).collect()
    want = {r.page_id: plain(r.url) for r in read_table(spark, folder, "pages").collect()}
    assert len(got) == read_table(spark, folder, "pages").count()
    for r in got:
        host, path, rule, verdict = want[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_a_text_of_many_rows_is_counted_in_many_tasks(spark, scratch):
    """The rows of a common text don't meet in one task, and none is lost."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(9000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'the same', concat('n', id)) AS text")
    counted = count_tokens(docs, path, scratch)
    assert counted.select("doc_id").distinct().count() == counted.count() == 9000
    hot = counted.where("doc_id % 3 = 0")
    assert hot.select("n_tokens").distinct().count() == 1
    assert hot.selectExpr("spark_partition_id() AS p").groupBy("p").count().where("count > 1500").isEmpty()
    assert count_tokens(docs.limit(0), path, scratch).isEmpty()


def test_relative_links_join_their_aliases(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("a.org", "/es/", "block")],
                                  "host string, path string, verdict string")
    targets = {"http://a.org/1": "/es/page", "http://a.org/x/2": "../es/p?a=1&amp;b=2",
               "http://b.org/3": "//bad.org/x", "http://b.org/4": "mailto:a@bad.org",
               "http://b.org/5": "http://[bad.org/", "http://b.org/6": "#top", "none": "/es/page"}
    pages = spark.createDataFrame(
        [(i, url, f'<link rel="canonical" href="{t}">') for i, (url, t) in enumerate(targets.items())],
        "page_id long, url string, html string")
    links = {r.url: r.target for r in page_links(pages).collect()}
    assert links == {"http://a.org/1": "http://a.org/es/page", "http://b.org/3": "http://bad.org/x",
                     "http://a.org/x/2": "http://a.org/es/p?a=1&b=2", "http://b.org/6": "http://b.org/6#top"}
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules, page_links(pages)).collect()}
    assert [got[i] for i in range(7)] == ["block"] * 3 + ["allow"] * 4


def test_a_long_page_without_end_tags():
    cells = "".join(f"<td>cell number {i}" for i in range(50_000))
    start = time.monotonic()
    text = main_text(f"<table><tr>{cells}</table>")
    assert text.count("\n\n") == 49_999 and time.monotonic() - start < 20
    assert main_text("<main><ul><li>one<ul><li>two</ul><li>three</ul></main>") == "one\n\ntwo\n\nthree"
