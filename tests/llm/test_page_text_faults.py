"""Pages whose markup or layout could cost text. All pages are made up."""

from __future__ import annotations

import time

from fleetlens.llm.page_text import blocks, extract_text, train_extractor


def test_quotes_count_only_after_an_equals_sign():
    page = ("<p title=it's>First words don't stop here.</p><p data-x = \"a>b\">Second.</p><p 'odd'>Third's.</p>"
            "<p title='x > y' class=z>Fourth.</p><p title=>Fifth.</p>")
    assert [b.text for b in blocks(page)] == ["First words don't stop here.", "Second.", "Third's.", "Fourth.", "Fifth."]


def test_an_article_in_a_plain_container_is_found(spark):
    text = [f"Line {i} of the text, which is long enough to be read with some care." for i in range(4)]
    def page(tag: str) -> str:
        return (f"<nav><a href=/>Home</a></nav><{tag}>{''.join(f'<p>{x}</p>' for x in text)}<div class=ad>Buy now and save.</div></{tag}>"
                "<footer>© us, all rights reserved</footer>")
    fields = "page_id long, url string, html string"
    chain = train_extractor(spark.createDataFrame([(i, "u", page("article")) for i in range(40)], fields))
    plain = spark.createDataFrame([(1, "u", page("div"))], fields)
    assert extract_text(plain, chain).first().text == "\n".join(text)
    assert extract_text(plain.limit(0), train_extractor(plain.limit(0))).collect() == []


def test_many_open_tags_take_seconds():
    start = time.process_time()
    found = list(blocks("<div>" * 50_000 + "</section>" * 50_000 + "<button>x</div>" * 20_000 + "end"))
    assert found[-1].text == "end" and time.process_time() - start < 20
