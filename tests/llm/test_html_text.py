"""The article is found whatever the page's layout; all pages are made up for the tests."""

from __future__ import annotations

import os
import re
import time
from html import unescape

import pytest

from delaycast.llm import jobs
from delaycast.llm.html_text import main_text

PROSE = "This is a long paragraph, with commas, that tells a story about the town. " * 3
ARTICLE = f"<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p><p>Short.</p>"
TEXT = "\n".join(["Title", PROSE.strip(), PROSE.strip(), "Short."])
MENU = "<ul>" + "<li><a href=/x>Menu item</a></li>" * 6 + "</ul>"

LAYOUTS = {
    "head without end tag": f"<html><head><title>x</title><body><nav>{MENU}</nav><article>{ARTICLE}</article>",
    "head without end tag or body": f"<head><meta charset=utf-8><title>x</title><div>{ARTICLE}</div>",
    "form around the page": f"<body><form action=/><nav>{MENU}</nav><div>{ARTICLE}</div><input></form>",
    "wrapper named for its sidebar": f"<div class='content-sidebar-wrap'><article>{ARTICLE}</article><aside>{PROSE}</aside></div>",
    "wrapper named for its sidebar, no article": f"<div class='site has-sidebar'><div>{ARTICLE}</div><div class=sidebar>{MENU}<p>About me.</p></div></div>",
    "menu never closed": f"<nav>{MENU}<article>{ARTICLE}</article><footer>{PROSE}</footer>",
    "menu never closed, no article": f"<nav>{MENU}<div>{ARTICLE}</div>",
    "menu never closed, bare paragraphs": f"<nav>{MENU}{ARTICLE}",
    "long comments": f"<div>{ARTICLE}</div><div class=comments><p>{PROSE * 9}</p></div>",
    "comments as articles": f"<div>{ARTICLE}</div><section id=comments><article class=comment><p>{PROSE * 9}</p></article></section>",
    "related articles": f"<main>{ARTICLE}</main><aside class=related><article><p>{PROSE}</p></article></aside>",
    "body open for comments": f"<div class=comments-open><div>{ARTICLE}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layout(layout):
    assert main_text(LAYOUTS[layout]) == TEXT


def test_furniture_alone_is_no_article():
    assert main_text(f"<footer>{PROSE}</footer>") == main_text(f"<nav>{MENU}</nav>") == main_text("<form>Name</form>") == ""


@pytest.mark.parametrize("start", ["<div>x ", "<b>x ", "<p><b>x", "<li>x", "<ul><li>x", "<td>x", "</i><div>", "<nav>x"])
def test_unclosed_elements_take_little_time(start):
    begin = time.process_time()
    main_text(start * 8000)
    assert time.process_time() - begin < 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pages_give_their_article_element(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = {r.page_id: r for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    got = {r.page_id: r for r in jobs.page_main_text(spark, data_dir).collect()}
    assert got.keys() == pages.keys()
    for page_id, page in pages.items():
        article = re.search(r"(?s)<article>(.*)</article>", page.html or "")
        # Breaks are white space, inline tags nothing; every other tag parts blocks.
        plain = re.sub(r"(?s)<!--.*?-->|<script.*?</script>|<style.*?</style>", "", article[1] if article else "")
        plain = re.sub(r"</?(?:a|b|i|em|strong|span)\b[^>]*>", "", re.sub(r"<br\s*/?>", " ", plain))
        blocks = [" ".join(unescape(block).split()) for block in re.split(r"<[^>]*>", plain)]
        assert got[page_id].text == "\n".join(filter(None, blocks)), page_id
        assert got[page_id].n_chars == len(got[page_id].text)
