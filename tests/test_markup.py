"""Selectors over page markup, without Spark."""

# All pages, payloads and rows here are made up for the tests.

from __future__ import annotations

import os
import random
import time

import pyarrow.parquet as pq
import pytest

from shelfwatch.functions.markup import PageQuery
from shelfwatch.functions.pages import (
    embedded_product_json,
    pick_cards_a,
    pick_cards_b,
    pick_embedded_product,
    pick_filter_values,
    pick_product_markup,
)
from tests.html_tree import parse_html


def texts(page: str, selector: str) -> list[str]:
    return [el.text() for el in PageQuery(texts={"found": selector}).find(page)["found"]]


def test_unclosed_elements_end_with_their_parent():
    page = "<div class='a'><p>one<p>two</div><span class='b'>x</span>"
    assert texts(page, "div.a p") == ["one", "two"]
    assert texts(page, "div.a span") == [] and texts(page, "span.b") == ["x"]


def test_cut_inside_start_tag_drops_the_element():
    assert len(texts('<div class="proLoop">a</div><div class="proLoop" data-x="1', "div.proLoop")) == 1


def test_entities_and_text_joining():
    [link] = PageQuery(texts={"links": "a"}).find('<a href="/x?a=1&amp;b=2"> Tom &amp; <b> Jerry </b> </a>')["links"]
    assert link.get("href") == "/x?a=1&b=2" and link.text() == "Tom &Jerry"


def test_script_text_is_not_element_text():
    assert texts("<div class='x'>a<script>var p = '</p>';</script>b</div>", "div.x") == ["ab"]


@pytest.mark.parametrize("page, text", [
    ("<p><a title=don't href=/x>Hello</a> world. It's fine.</p>", "Helloworld. It's fine."),
    ('<p><img alt="5"" src=a>Shown</p>', "Shown"),
    ('<p title="a > b">c < d</p>', "c < d"),
    ("<p>one<!-- <p>no</p> -->two<!-->three</p>", "onetwothree"),
    ("<P CLASS='X'>one<TEMPLATE><p>no</p></TEMPLATE></P>", "one"),
    ("<p>a<br/>b<script>cut off </p>", "ab"),
])
def test_markup_as_browsers_read_it(page, text):
    assert texts(page, "p") == [text]


SELECTORS = ["div", "p", "li", ".a", "div .a", "ul li", "[data-x]", "p b", ".a .b span", "#i b", "option", "div div p", "input[value=a&b]", "script"]
PIECES = [f"<{tag}{attrs}>" for tag in "div p li ul b span option select input dt dd dl table td h1 optgroup".split()
          for attrs in ("", " class=a", " class='b a'", " id=i data-x", ' value="a&amp;b" class="b"')]
PIECES += [f"</{tag}>" for tag in "div p li ul b span option select dl table td h1 i".split()] * 4
PIECES += [" one ", "two &amp; ", "&nbsp;", "<script>if (a<b) '<p>'</script>", "<!-- <b> -->", "<br/>", "x"] * 4


def test_queries_equal_selecting_from_a_tree():
    """Made-up pages of elements that are closed late, twice, in the wrong order or never."""
    pick, found = random.Random(7), 0
    together = PageQuery(texts={selector: selector for selector in SELECTORS})
    for _ in range(1500):
        page = "".join(pick.choices(PIECES, k=pick.randrange(1, 60)))
        root, answers = parse_html(page), together.find(page)
        for selector in SELECTORS:
            expected = [(el.raw_text() if selector == "script" else el.text(), el.attrs) for el in root.select(selector)]
            assert [(el.text(), el.attrs) for el in answers[selector]] == expected, (page, selector)
            found += len(expected)
        outer, inner = answers["div"], answers[".a"]
        assert [el and el.first_inside(inner) and el.first_inside(inner).attrs for el in outer] == [
            el.select_one(".a") and el.select_one(".a").attrs for el in root.select("div")]
    assert found > 10_000


@pytest.mark.parametrize("piece", ["<a ", "<b>", "<a x=\"", "<!-- ", "<p><b>", "</i>", "<li><b>", "<", "<script>", "<a x='>", "<dl><dt>", "&"])
def test_time_is_linear_for_malformed_pages(piece):
    page = "<b>" * 30_000 + piece * (1_000_000 // len(piece))
    began = time.process_time()
    texts(page, "p a")
    assert time.process_time() - began < 8


def test_options_close_each_other():
    html = ('<select id="product-select"><option value="1" data-price="15000000">'
            '<option value="2" data-price=""></select>')
    opts = pick_product_markup(html)["options"]
    assert [o["value"] for o in opts] == ["1", "2"]
    assert opts[1]["data_price"] == "" and opts[1]["data_max"] is None


FILTERS = ('<input data-filter="(vendor:product=Acme)"><input data-filter="(price:product<100)">'
           '<input data-filter="(vendor:product= Mota )">')


def test_filter_values():
    assert pick_filter_values(FILTERS)["values"] == [
        "(vendor:product=Acme)", "(price:product<100)", "(vendor:product= Mota )"]


CARD_A = ('<div class="product-inner" data-proid="101"><h3 class="titleproduct">'
          '<a href=" /products/soap ">Soap</a></h3></div>'
          '<div class="product-inner"><h3 class="titleproduct"><a href="/p">X</a></h3></div>')


def test_cards_a():
    cards = pick_cards_a(CARD_A)["cards"]
    assert cards[0] == {"proid": "101", "has_link": True, "href": " /products/soap ", "link_text": "Soap"}
    assert cards[1]["proid"] is None


CARD_B = """<div class="proLoop">
  <p class="productName"><a href="/products/toner">Toner</a></p>
  <div class="loopvendor"><a class="fill-vendor">ACME</a></div>
  <div data-product-id="202"></div><button class="js-favorites" data-id="203"></button>
  <div class="proPrice"><span class="pro-price">150.000₫</span>
    <span class="pro-price-del"><del class="compare-price">200.000₫</del></span></div>
  <span class="sold-out"></span>
</div>"""


def test_cards_b():
    c = pick_cards_b(CARD_B)["cards"][0]
    assert c["data_product_id"] == "202" and c["favorite_id"] == "203"
    assert c["vendor_text"] == "ACME" and c["price_text"] == "150.000₫"
    assert c["market_text"] == "200.000₫" and c["sold_out"] is True


def test_embedded_json_ignores_braces_in_strings():
    script = ('window.F1GENZ_vars = {product: {data: {"id": 1, "title": "a } b", '
              '"variants": []}}};')
    assert embedded_product_json(script) == '{"id": 1, "title": "a } b", "variants": []}'


def test_embedded_json_needs_non_empty_valid_object():
    assert embedded_product_json("window.F1GENZ_vars = {product: {data: {}}}") is None
    assert embedded_product_json("window.F1GENZ_vars = {product: {data: {\"a\": NaN}}}") is None
    assert embedded_product_json("var x = {product: {data: {\"a\": 1}}}") is None


def test_first_valid_script_wins():
    html = ("<script>window.F1GENZ_vars = {product: {data: {oops}}}</script>"
            "<script>window.F1GENZ_vars = {product: {data: {\"id\": 7}}}</script>"
            "<div class='bottomloopend21'>Đã bán 42</div>")
    got = pick_embedded_product(html)
    assert got == {"payload": '{"id": 7}', "payload_once": None, "sold_text": "Đã bán 42"}


def test_truncated_script_keeps_arrived_text():
    html = '<script>window.F1GENZ_vars = {product: {data: {"id": 9}}};'
    assert pick_embedded_product(html)["payload"] == '{"id": 9}'


def test_untidy_pages_equal_their_trees():
    """Every page of the shared untidy-HTML table."""
    path, found = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"), 0
    selectors = ["nav a", "article h1", "article p", "footer"]
    query = PageQuery(texts={selector: selector for selector in selectors})
    for page in pq.read_table(path, columns=["html"]).column("html").to_pylist():
        root, answers = parse_html(page), query.find(page)
        for selector in selectors:
            assert [el.text() for el in answers[selector]] == [el.text() for el in root.select(selector)]
            found += len(answers[selector])
    assert found > 1000
