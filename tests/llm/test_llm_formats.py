"""Token encoding, page text, archives and preference pairs."""

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from loanlens.llm import byte_bpe, page_text, warc
from loanlens.llm.perfect_hash import PerfectHash
from loanlens.llm.preferences import TURNS, format_preferences


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys).lookup(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).lookup(keys[:3]).tolist() == [-1] * 3
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 5], dtype=np.uint64))


def test_encoding_equals_the_public_tokenizer(spark):
    ranks = byte_bpe.rank_file()
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=known, special_tokens={})
    pick = random.Random(2)
    texts = [None, "", "it's we'll  x\n\n y  ", "naïve œuvre ½² 漢字 😀", "<|endoftext|>", "a" * 5000, "a\x1cb\x85c\xa0 d"]
    texts += ["".join(pick.choices("ab '\n\t\x0b\x1c\x85\xa0é½1²st.,-漢", k=30)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("ids", byte_bpe.encode(spark, F.col("text"), ranks))
    for row in rows.withColumn("back", byte_bpe.decode(spark, F.col("ids"), ranks)).collect():
        assert row.ids == public.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")


def test_main_text(spark):
    page = lambda body: f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><header>Site</header>{body}<footer>&copy; us</footer></body></html>"
    pages = [
        page("<article><h1>Title</h1><p>One <b>bo</b>ld &amp; two<br>three<p>Four\n\n five<div class='ad'>Buy</div><section class=comments>Nice!</section></article>"),
        page("<article><p>Short</article><aside>More</aside>"), page("<form>Search</form>"), None, "",
        page("<article><p>Short</article><script>var a='</p>';</script><div id='cookie-notice'>Ok?</div>"), "<article><p>Cut off <b"]
    rows = spark.createDataFrame([(i, "http://a.example/x" if i % 2 else None, x, "h") for i, x in enumerate(pages)], "page_id long, url string, html string, host string")
    found = [r.text for r in page_text.main_text(rows).orderBy("page_id").collect()]
    assert found == ["Title One bold & two three Four five", "Short", "", "", "", "Short", "Cut off"]


def main_texts(spark, pages):
    rows = spark.createDataFrame([(i, "http://a.example/x", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.main_text(rows).orderBy("page_id").collect()]


def test_main_text_has_all_open_slots_without_the_template(spark):
    parts = lambda i: f"<div>Site name</div><section class=intro>Why {i}</section><section class=methods>How {i}</section><p>Read more</p>"
    assert main_texts(spark, map(parts, range(5))) == [f"Why {i} How {i}" for i in range(5)]
    articles = lambda i: f"<p>Top {i}</p><article id=title-{'x' * i}>One {i}<div>Share this</div></article><article class=second>Two {i}</article>"
    assert main_texts(spark, map(articles, range(5))) == [f"One {i} Two {i}" for i in range(5)]
    assert main_texts(spark, ["<article>Copy</article>"] * 5) == ["Copy"] * 5


def test_names_and_open_heads_never_hide_the_main_text(spark):
    inside = "<div class=sidebar>Other {0}</div><div>Long text {0}</div>"
    page = "<div id=page class=has-sidebar>" + inside + "</div>"
    assert main_texts(spark, [page.format(i) for i in range(4)]) == [f"Long text {i}" for i in range(4)]
    post = "<head><title>T</title><body><article class='post category-{1}'>Post {0}</article><section class=comments><article>Nice {0}</article></section>"
    assert main_texts(spark, [post.format(i, "social" if i == 3 else "news") for i in range(4)]) == [f"Post {i}" for i in range(4)]


def test_shared_headings_and_names_with_other_words_stay(spark):
    page = ("<article><h1>Title {0}</h1><h2>Summary</h2><p>Short {0}<h2>Method</h2><p>Long {0}<div>Figure</div><section class='related-work'>Others {0}</section>"
            "<section class='social-history'>Once {0}</section><div class=share-buttons>Share {0}</div><div>Terms apply</div></article><div class=comment-list>Nice {0}</div>")
    assert main_texts(spark, [page.format(i) for i in range(6)]) == [
        f"Title {i} Summary Short {i} Method Long {i} Figure Others {i} Once {i}" for i in range(6)]


def test_a_text_that_pages_happen_to_share_is_no_template(spark):
    page = "<div class=x><p>Site</p></div><section><p>{0}</p></section><div>End</div>"
    texts = ["Sold out"] * 10 + ["Other"]
    assert main_texts(spark, [page.format(x) for x in texts]) == texts


def test_deeply_nested_pages(spark):
    deep = "<div>" * 50_000 + "Inside" + "</div>" * 49_999 + "<div class=ad>" * 50_000 + "Advert"
    assert main_texts(spark, [deep, "<section>" * 50_000 + "Open", "</div>" * 50_000 + "Closed"]) == ["Inside", "Open", "Closed"]


def test_templates_do_not_grow_with_the_host(spark):
    rows = spark.range(300).selectExpr("'http://a.example/' url", "concat('<div class=sidebar id=', translate(id, '0123456789', 'abcdefghij'), '>Text ', id) html")
    assert len(page_text.templates(page_text.count_tokens(rows)).first().template) < 5


def test_archives(spark, tmp_path):
    pages = [(i, f"http://a.example/{i} ü" if i else None, x) for i, x in enumerate([None, "", "same", "other é" * 3000, "same"])]
    rows = spark.createDataFrame(pages + [(i, "u", f"<p>page {i}</p>" * 40) for i in range(5, 400)], "page_id long, url string, html string")
    assert warc.write_archives(rows.coalesce(2), str(tmp_path)) == 400
    read = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert len(read) == 400 and not any(r.error for r in read.values())
    assert {i: r.refers_to for i, r in read.items() if r.record_type == "revisit"} == {0: "<urn:page:1>", 2: "<urn:page:4>"}
    assert read[3].payload.decode() == pages[3][2] and read[2].payload_bytes == 4 and read[2].payload_digest == read[4].payload_digest


def test_damaged_records_are_reported():
    record = warc.record_of(1, "http://a.example/", b"text", None, "2024-01-01T00:00:00Z")
    assert warc.parsed(record)["payload"] == b"text"
    assert warc.parsed(record[:-6] + b"\r\n\r\n")["error"] == "wrong content-length"
    assert warc.parsed(record.replace(b"WARC-Date", b"WARC-Data"))["error"] == "no warc-date"
    assert warc.parsed(record.replace(b"text\r\n", b"test\r\n"))["error"] == "wrong payload digest"


def test_preferences(spark):
    # Conversations made up for this test.
    ask, good, bad = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "No")
    pairs = [(1, [ask, good, ask, good], [ask, good, ask, bad]), (2, [ask], [ask]), (3, None, [bad]), (4, [ask, (None, None)], [ask, (None, ""), bad])]
    rows = format_preferences(spark.createDataFrame(pairs, f"id int, chosen {TURNS}, rejected {TURNS}")).orderBy("id").collect()
    assert [r.n_shared for r in rows] == [3, 1, 0, 2]
    assert rows[0].prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nHi<|end|>\n"
    assert [tuple(x) for x in rows[0].rejected_completion] == [("<|assistant|>\n", False), ("No<|end|>\n", True)]
    assert rows[1].chosen_completion == [] and rows[2].prompt == ""


def test_archives_of_failed_tasks_are_not_read(spark, tmp_path):
    rows = spark.createDataFrame([(i, None, f"<p>page {i}") for i in range(40)] + [(3, None, "<p>page 4")], "page_id long, url string, html string")
    folder = str(tmp_path)
    warc.write_archives(rows, folder)
    left = next(x for x in tmp_path.iterdir() if x.name.endswith(".warc.zst"))
    (tmp_path / "part-00000-0009-77.warc.zst").write_bytes(left.read_bytes())  # a copy, as a task leaves that is lost after writing it
    found = [(int(r.record_id[10:-1]), r.record_type) for r in warc.read_archives(spark, folder).collect()]
    # Page 3 is stored twice, the second time with the html of page 4.
    assert sorted(found) == sorted([(i, "response") for i in range(40)] + [(3, "revisit")])
