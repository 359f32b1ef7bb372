"""Main text of web pages and web archives; all pages here are made up for the tests."""

import gzip
import hashlib
import time

import pytest
from pyspark.sql import functions as F

from featurework.llm import html, html_examples, warc
from featurework.session import fresh_dir

PAGES = "page_id long, url string, html string"


def texts(spark, pages):
    rows = spark.createDataFrame(list(enumerate(pages)), "n int, html string")
    got = rows.select("n", html.extract_main_text(F.col("html")).alias("text")).collect()
    return [x.text for x in sorted(got)]


def test_article_without_what_surrounds_it(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">Buy one, get another one for half of its usual price today.</div>
      <article><h1>Fish &amp; chips</h1><p>A long   walk<br>by the sea makes people hungry, and so does the cold.
      <p>Yes.</p></article><section class="comments"><p>I could not agree more with what you say here about fish.</p></section>
      <footer>&copy; The paper, which is printed every day but Sunday in this town.</footer></body></html>"""
    assert texts(spark, [page]) == [
        "Fish & chips\n\nA long walk by the sea makes people hungry, and so does the cold.\n\nYes."]


def test_null_empty_and_broken_pages(spark):
    assert texts(spark, [None, "", "<p", "<!-- only a note -->", "<nav><a href='/'>Home</a></nav>"]) == [""] * 5
    assert texts(spark, ["<p>It rains in the north &am"]) == ["It rains in the north &am"]


def test_hidden_elements_without_end_tags(spark):
    text = "A long walk by the sea makes people hungry, and so does the cold of the north."
    article = f"<article><p>{text}</p></article>"
    pages = ['<div><input list="x"><datalist id="x"><option value="a"><option value="b"></datalist></div>' + article,
             "<div><button>Buy</div>" + article, "<ul><li><object data='x'>None</li></ul>" + article,
             "<div><noscript><div>Switch scripts on</div> to read</div>" + article,
             "<div><textarea></div> not shown</textarea></div>" + article]
    assert texts(spark, pages) == [text] * len(pages)


LONG = "A long walk by the sea makes people hungry, and so does the cold of the north in winter."


def test_names_and_forms_around_a_whole_article_do_not_hide_it(spark):
    article = f"<p>{LONG}</p><p>{LONG}</p>"
    around = ['<article class="post category-search tag-ads">{}</article>', '<article class="social-policy">{}</article>', '<main id="share-index">{}</main>',
              '<form action="/"><div>{}</div></form>', '<div class="page with-sidebar"><div id="search-results">{}</div></div>']
    assert texts(spark, [x.format(article) for x in around]) == [f"{LONG}\n\n{LONG}"] * len(around)
    comments = f"<article><p>{LONG}</p></article><div id='comments'>{article * 5}</div><div class='ad'>{LONG}</div>"
    assert texts(spark, [comments]) == [LONG]


def test_neighbours_tell_short_answers_from_lists_of_stories(spark):
    stories = "".join(f"<li><a href='/{i}'>What the harbour master said to us last {day}</a></li>" for i, day in enumerate(("Monday", "Friday", "Sunday")))
    assert texts(spark, [f"<body><p>{LONG}</p><p>No.</p><p>{LONG}</p><ul>{stories}</ul></body>"]) == [f"{LONG}\n\nNo.\n\n{LONG}"]


def test_the_tree_asks_about_neighbours():
    def asked(tree):
        return set() if isinstance(tree, float) else {html.FEATURES[tree[0]]} | asked(tree[2]) | asked(tree[3])

    assert asked(html.main_text_tree()) & {"words_before", "links_before", "words_after", "links_after"}


def test_stray_end_tags_neither_show_hidden_text_nor_take_long(spark):
    article = f"<article><p>{LONG}</p></article>"
    pages = [f"<p>{LONG}</p><template>hidden</p> and still hidden</template>", f"<svg>{'</div></p>' * 50_000}</svg>{article}",
             f"{'<div>' * 20_000}{'</section>' * 20_000}{article}", f"{'<div class=ad>' * 20_000}{'</div>' * 20_000}{article}"]
    start = time.monotonic()
    assert texts(spark, pages) == [LONG] * len(pages) and time.monotonic() - start < 20


def test_tree_explains_its_examples():
    tree = html.main_text_tree()
    for page in html_examples.PAGES:
        blocks = html.text_blocks(page)
        assert [bool(x >= 0.5) for x in html.tree_scores(tree, html.block_features(blocks))] == [b[6] for b in blocks]


@pytest.fixture(scope="module")
def archive(spark):
    long = "é" * 60
    rows = [(5, "http://a/5", long), (3, "http://a/3 x", long), (9, None, long), (4, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", ""), (9, None, long), (None, "u", long + "!"), (1, "u", "x" * 5000),
            (9, None, "only here" * 20)]
    folder = fresh_dir(spark, "archive-test")
    manifest = warc.write_archives(spark.createDataFrame(rows, PAGES), folder, file_bytes=300, shard_bytes=500)
    return rows, folder, manifest


def test_archives_round_trip(spark, archive):
    rows, folder, manifest = archive
    got = warc.read_archives(manifest, folder).collect()
    assert len(got) == len(rows)
    bodies = {hashlib.sha256((h or "").encode()).hexdigest(): (h or "").encode() for _, _, h in rows}
    assert sorted((str(x.page_id), x.payload_digest) for x in got) == sorted(
        (str(i), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in rows)
    for x in got:
        body = bodies[x.payload_digest]
        repeats = x.page_id in (5, 9) and body == ("é" * 60).encode()
        assert (x.payload_bytes, x.refers_to) == (len(body), 3 if repeats else None)
        assert x.record_type == ("revisit" if repeats else "response")
        assert x.payload is None if repeats else bytes(x.payload) == body


def test_manifest_describes_the_files(archive):
    _, folder, manifest = archive
    root = folder.removeprefix("file:")
    files = manifest.collect()
    assert len(files) > 1
    for x in files:
        with open(f"{root}/{x.file}", "rb") as file:
            packed = file.read()
        assert len(packed) == x.compressed_bytes and hashlib.sha256(packed).hexdigest() == x.sha256
        assert gzip.decompress(packed).count(b"WARC/1.1\r\n") == x.records


def test_same_rows_make_the_same_files(spark, archive):
    rows, _, manifest = archive
    again = warc.write_archives(spark.createDataFrame(rows[::-1], PAGES).repartition(3), fresh_dir(spark, "archive-test"), file_bytes=300, shard_bytes=500)
    assert sorted(again.collect()) == sorted(manifest.collect())


def test_no_pages(spark):
    folder = fresh_dir(spark, "archive-test")
    manifest = warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(manifest, folder).count() == 0
