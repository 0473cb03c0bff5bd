"""Chats, archives and pages: exact round trips and pages whose main text is known."""

from __future__ import annotations

import io
import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabmetrics.llm import chat, html_text, warc

PARTS = st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "<\\|im_end|>", "\n", "a", "|", "é"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\\nb", "a\nb", "\\", "<\\|im_end|>\\\n"]), PARTS), max_size=5))
def test_chats_come_back_as_they_were(turns):
    formatted, spans = chat.render(turns)
    assert [(r, t) for r, t, _ in chat.parse(formatted)] == turns
    assert "".join(chat.unescape(formatted[a:b]) for a, b in spans) == "".join(t for r, t in turns if r == "assistant")


def test_conversations_with_missing_fields(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "b</s>")]
    back = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in back.collect()}
    assert got == {1: ([("user", ""), ("assistant", "b</s>"), ("assistant", "b</s>")], "b</s>b</s>"), None: ([("", "x")], "")}


def test_every_range_split_finds_each_record_once():
    # Random payloads hold gzip magic numbers of their own.
    payloads = [os.urandom(n) + warc.MAGIC + b"\x00" * 20 for n in (0, 10, 5000, 40_000, 100)]
    data = b"".join(warc.record(i, "http://x", p, None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads))

    class File(io.BytesIO):
        def size(self):
            return len(data)

    for step in (7, 997, 20_000, len(data)):
        found = [r for start in range(0, len(data), step) for r in warc.records_in(File(data), start, min(start + step, len(data)))]
        assert [r["payload"] for r in found] == payloads


def test_archives_return_all_pages(spark):
    rows = [(1, "u1", "same"), (5, "u5", "same"), (3, None, "same"), (7, "u7", None), (8, "u8", "x" * 200_000), (None, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, "2024-01-01T00:00:00Z"), range_bytes=300).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in got.items()} == {
        1: ("revisit", 5, 4), 5: ("response", None, 4), 3: ("revisit", 5, 4), 7: ("response", None, 0),
        8: ("response", None, 200_000), None: ("response", None, 1),
    }
    assert warc.read_archives(warc.write_archives(pages.limit(0), "2024-01-01T00:00:00Z")).count() == 0


def test_main_text_leaves_the_rest_of_the_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
    words<p>Second&nbsp;one</article><section id="comments"><p>I disagree with all of this at length.</p></section>
    <footer>About us</footer></body></html>"""
    model = html_text.trained()
    assert model.main_text(page) == "A & B\n\nFirst bold words\n\nSecond one"
    assert model.main_text(None) == model.main_text("") == ""


def test_formulas_belong_to_their_sentence():
    page = "<article><h1>T</h1><p>Let <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> be given</article>"
    assert html_text.trained().main_text(page) == "T\n\nLet x=2 be given"


@pytest.mark.parametrize("tag", ["ol", "ul", "ul class=references"])
@pytest.mark.parametrize("items", [1, 3, 200])
def test_an_article_keeps_its_list_of_links(tag, items):
    links = "".join(f"<li><a href=/{n}>Source number {n}</a></li>" for n in range(items))
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul>"
    page = (
        f"<nav>{menu}</nav><article><h1>Title</h1><p>{'word ' * 40}</p><h2>Sources</h2><{tag}>{links}</{tag[:2]}>"
        f"<ul class=related><li><a href=/x>Read this too</a></li></ul></article><div class=menu>{menu}</div>"
    )
    expected = ["Title", ("word " * 40).strip(), "Sources", *(f"Source number {n}" for n in range(items))]
    assert html_text.trained().main_text(page).split("\n\n") == expected


def test_tags_that_never_end_take_one_pass():
    start = time.monotonic()
    for piece in ("<a ", "<script ", "<p class='", '<a href="x', "<!x ", "<a =' "):
        html_text.Page("<p>text</p>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 20
    assert html_text.Page("<p title=it's>some <b class='x>y'>text</b></p>").blocks == [(1, "some text")]


def test_a_head_may_end_without_its_tag():
    model = html_text.trained()
    start = "<!doctype html><html><head><meta charset=utf-8><title>T</title><script>s()</script><link href=x>\n"
    article = "<article><h1>Title</h1><p>First words of the text</article>"
    assert model.main_text(f"{start}<body>{article}</body></html>") == "Title\n\nFirst words of the text"
    assert model.main_text(start + article) == "Title\n\nFirst words of the text"
    assert html_text.Page(f"{start}bare text").blocks == html_text.Page(f"{start}</head>bare text").blocks == [(0, "bare text")]


def test_marginals_equal_enumeration():
    """Sum-product against summing over all labellings of a small tree."""
    from itertools import product

    model = html_text.trained()
    page = html_text.Page("<div class=menu><p>a b</p></div><main><h1>c</h1><div><p>d e f g</p></div></main>")
    own = [sum(model.evidence.get(f, 0.0) for f in found) for found in page.features()]
    total, content = 0.0, [0.0] * len(own)
    for labels in product((0, 1), repeat=len(own)):
        weight = model.root if labels[0] else 1 - model.root
        for i in range(1, len(own)):
            chance = model.inherits[html_text.kind(page.tags[i])][labels[page.parent[i]]]
            weight *= (chance if labels[i] else 1 - chance) * (2.718281828459045 ** own[i] if labels[i] else 1)
        total += weight
        content = [c + weight * x for c, x in zip(content, labels)]
    assert all(abs(c / total - m) < 1e-9 for c, m in zip(content, model.marginals(page)))
