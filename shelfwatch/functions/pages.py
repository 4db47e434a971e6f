"""Per-page element pickers and the Arrow pass that runs them on executors.

Each picker reads one page body and returns only raw element texts and
attribute values (``None`` when the element or attribute is absent). Every
business rule applied to those values afterwards (reasons, ids, prices,
defaults) is a Catalyst expression in ``shelfwatch.operators.extract``.

``select_pages`` is the only place where page bodies leave the JVM. It is a
``mapInArrow`` pass: rows stream through in Arrow batches, every column other
than the body passes through untouched, and the body is dropped from the
output so no later shuffle carries it.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwatch.functions import markup
from shelfwatch.functions.markup import Element, PageQuery

# Python workers need not have this package installed: the page code travels
# with the task, pickled by value.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- pickers


def _text(el: Element | None) -> str | None:
    return None if el is None else el.text()


_FILTERS = PageQuery({"inputs": "input[data-filter]"})


def pick_filter_values(page: str | None) -> dict:
    """data-filter values of every input element (first shop's brand page)."""
    return {"values": [el.get("data-filter") for el in _FILTERS.find(page)["inputs"]]}


_BRANDS = PageQuery(texts={"titles": "div.boxlistbrand span.brand-title"})


def pick_brand_titles(page: str | None) -> dict:
    """Texts of the second shop's brand directory entries."""
    return {"values": [el.text() for el in _BRANDS.find(page)["titles"]]}


#: Cards of a page that are looked for together. A large brand's page may have any number of them.
CARDS_AT_ONCE = 256

_CARDS_A = PageQuery({"cards": "div.product-inner"}, {"links": "h3.titleproduct a"})


def _cards_a(page: str | None) -> Iterator[dict]:
    for found in _CARDS_A.find_in_parts(page, CARDS_AT_ONCE):
        for card in found["cards"]:
            link = card.first_inside(found["links"])
            yield {
                "proid": card.get("data-proid"),
                "has_link": link is not None,
                "href": link and link.get("href"),
                "link_text": _text(link),
            }


def pick_cards_a(page: str | None, gather: Callable[[Iterator[dict]], Iterable[dict]] = list) -> dict:
    """The first shop's product cards; with ``gather=iter`` they are read one by one."""
    return {"cards": gather(_cards_a(page))}


_CARDS_B = PageQuery(
    {"cards": "div.proLoop", "ids": "[data-product-id]", "favorites": "button.js-favorites", "sold_out": ".sold-out"},
    {"links": "p.productName a", "vendors": ".loopvendor .fill-vendor", "prices": ".proPrice .pro-price",
     "market_prices": ".proPrice .pro-price-del .compare-price"},
)


def _cards_b(page: str | None) -> Iterator[dict]:
    for found in _CARDS_B.find_in_parts(page, CARDS_AT_ONCE):
        for card in found.pop("cards"):
            first = {name: card.first_inside(matches) for name, matches in found.items()}
            link, pid, favorite = first["links"], first["ids"], first["favorites"]
            yield {
                "has_link": link is not None,
                "href": link and link.get("href"),
                "link_text": _text(link),
                "data_product_id": pid and pid.get("data-product-id"),
                "favorite_id": favorite and favorite.get("data-id"),
                "vendor_text": _text(first["vendors"]),
                "price_text": _text(first["prices"]),
                "market_text": _text(first["market_prices"]),
                "sold_out": first["sold_out"] is not None,
            }


def pick_cards_b(page: str | None, gather: Callable[[Iterator[dict]], Iterable[dict]] = list) -> dict:
    """The second shop's product cards with their offers; with ``gather=iter`` they are read one by one."""
    return {"cards": gather(_cards_b(page))}


def _reject_constant(name: str):
    raise ValueError(name)


def _decoder() -> json.JSONDecoder:
    # Built per call, never held at module level: decoder objects do not
    # pickle, and this module travels to workers by value.
    return json.JSONDecoder(parse_constant=_reject_constant)


def embedded_product_json(script: str) -> str | None:
    """The JSON object after ``product:`` then ``data:`` in a script, or None.

    The object is cut by a JSON decoder, so braces inside JSON strings do not
    count. Only a valid, non-empty object qualifies; its text is returned as it
    appears in the page.
    """
    if "window.F1GENZ_vars" not in script:
        return None
    p = script.find("product:")
    if p < 0:
        return None
    d = script.find("data:", p + len("product:"))
    if d < 0:
        return None
    b = script.find("{", d + len("data:"))
    if b < 0:
        return None
    try:
        value, end = _decoder().raw_decode(script, b)
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict) and value:
        return script[b:end]
    return None


def keys_once(payload: str) -> str | None:
    """A JSON object's text with each key once, its last value winning; None if no key is repeated."""
    repeated = False

    def once(pairs: list) -> dict:
        nonlocal repeated
        value = dict(pairs)
        repeated = repeated or len(value) < len(pairs)
        return value

    value = json.loads(payload, object_pairs_hook=once)
    return json.dumps(value, ensure_ascii=False) if repeated else None


_EMBEDDED = PageQuery(texts={"scripts": "script", "sold": ".bottomloopend21"})


def pick_embedded_product(page: str | None) -> dict:
    """The first shop's product object and sold-count text."""
    found = _EMBEDDED.find(page)
    payload = next(filter(None, (embedded_product_json(script.text()) for script in found["scripts"])), None)
    once = None if payload is None else keys_once(payload)
    return {"payload": payload, "payload_once": once, "sold_text": _text(next(iter(found["sold"]), None))}


_OPTION_ATTRS = ("value", "data-title", "data-sku", "data-price", "data-max", "data-max-order")
_PRODUCT = PageQuery({"options": "#product-select option"}, {
    "name": "h1.page-product-info-title",
    "brand_text": "a.fill-vendor span",
    "price_text": ".page-product-info-newprice span",
    "market_text": ".page-product-info-oldprice span",
    "sold_text": ".sold-qtt strong",
})


def pick_product_markup(page: str | None) -> dict:
    """The second shop's product fields and variant options."""
    found = _PRODUCT.find(page)
    options = [{name.replace("-", "_"): option.get(name) for name in _OPTION_ATTRS} for option in found.pop("options")]
    return {name: _text(next(iter(matches), None)) for name, matches in found.items()} | {"options": options}


# ---------------------------------------------------------------- output types

_S = T.StringType()
CARD_A = T.StructType(
    [
        T.StructField("proid", _S),
        T.StructField("has_link", T.BooleanType()),
        T.StructField("href", _S),
        T.StructField("link_text", _S),
    ]
)
CARD_B = T.StructType(
    [
        T.StructField("has_link", T.BooleanType()),
        T.StructField("href", _S),
        T.StructField("link_text", _S),
        T.StructField("data_product_id", _S),
        T.StructField("favorite_id", _S),
        T.StructField("vendor_text", _S),
        T.StructField("price_text", _S),
        T.StructField("market_text", _S),
        T.StructField("sold_out", T.BooleanType()),
    ]
)
OPTION = T.StructType([T.StructField(a.replace("-", "_"), _S) for a in _OPTION_ATTRS])

PICKERS = {
    "filter_values": (pick_filter_values, [T.StructField("values", T.ArrayType(_S))]),
    "brand_titles": (pick_brand_titles, [T.StructField("values", T.ArrayType(_S))]),
    "cards_a": (partial(pick_cards_a, gather=iter), [T.StructField("cards", T.ArrayType(CARD_A))]),
    "cards_b": (partial(pick_cards_b, gather=iter), [T.StructField("cards", T.ArrayType(CARD_B))]),
    "embedded_product": (
        pick_embedded_product,
        [T.StructField("payload", _S), T.StructField("payload_once", _S), T.StructField("sold_text", _S)],
    ),
    "product_markup": (
        pick_product_markup,
        [
            T.StructField("name", _S),
            T.StructField("brand_text", _S),
            T.StructField("price_text", _S),
            T.StructField("market_text", _S),
            T.StructField("sold_text", _S),
            T.StructField("options", T.ArrayType(OPTION)),
        ],
    ),
}


#: Pages whose picked fields one step of the pass holds as Python objects, and how many items of their lists.
PAGES_PER_STEP = 256
ITEMS_AT_ONCE = 4096


class _Lists:
    """An Arrow column of lists; few of their items are Python objects at a time."""

    def __init__(self, column_type):
        self.type, self.ends, self.count, self.items, self.done = column_type, [0], 0, [], []

    def append(self, items: Iterable) -> None:
        for item in items:
            self.items.append(item)
            if len(self.items) == ITEMS_AT_ONCE:
                self._convert()
        self.ends.append(self.count + len(self.items))

    def _convert(self) -> None:
        import pyarrow as pa

        self.done.append(pa.array(self.items, type=self.type.value_type))
        self.count, self.items = self.count + len(self.items), []

    def column(self):
        import pyarrow as pa

        self._convert()
        return pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), pa.concat_arrays(self.done), type=self.type)


class _Values(list):
    """An Arrow column of single values."""

    def __init__(self, column_type):
        super().__init__()
        self.type = column_type

    def column(self):
        import pyarrow as pa

        return pa.array(self, type=self.type)


def select_pages(pages: DataFrame, picker: str, body_col: str = "body") -> DataFrame:
    """Run one picker over every page; the body is replaced by the picked fields.

    Parsing is per page and needs no shuffle: it runs where the scan put the
    rows, streaming Arrow batches (``spark.sql.execution.arrow.maxRecordsPerBatch``
    and ``maxBytesPerBatch`` bound them). Beside its batch, a worker holds one body
    as a Python string and the fields of one step, however many pages there are
    and however many cards a page has.
    """
    fn, fields = PICKERS[picker]
    keep = [f for f in pages.schema.fields if f.name != body_col]
    out_schema = T.StructType(keep + fields)
    keep_names = [f.name for f in keep]
    holders = {f.name: _Lists if isinstance(f.dataType, T.ArrayType) else _Values for f in fields}
    pages = pages.select(*keep_names, body_col)

    def run(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_PER_STEP):
                part = batch.slice(at, PAGES_PER_STEP)
                picked = {name: holder(arrow_schema.field(len(keep_names) + i).type) for i, (name, holder) in enumerate(holders.items())}
                for body in part.column(body_col):
                    for name, value in fn(body.as_py()).items():
                        picked[name].append(value)
                arrays = [part.column(n) for n in keep_names] + [values.column() for values in picked.values()]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return pages.mapInArrow(run, out_schema)
