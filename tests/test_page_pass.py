"""The Arrow pass that picks elements from pages, run on one batch in this process."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.functions.pages import select_pages


def run_pass(spark, monkeypatch, picker: str, batch: pa.RecordBatch, read) -> tuple[list, int]:
    """What ``read`` takes from the pass's output, and the most bytes that Python objects took meanwhile."""
    pages = spark.createDataFrame([], "fetch_id long, body string")
    monkeypatch.setattr(type(pages), "mapInArrow", lambda self, run, schema: run)
    run = select_pages(pages, picker)
    found = []
    tracemalloc.start()
    try:
        for part in run(iter([batch])):
            found += read(part)
        return found, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_a_batch_is_that_of_a_few_pages(spark, monkeypatch):
    # Made-up pages, the same size each.
    bodies = [f"<p>{'ế' * 7_000}</p><b class='bottomloopend21'>sold {n}</b>" for n in range(1_000)]
    batch = pa.RecordBatch.from_pydict({"fetch_id": range(1_000), "body": bodies})
    size = batch.nbytes
    del bodies
    sold, peak = run_pass(spark, monkeypatch, "embedded_product", batch, lambda part: zip(
        part["fetch_id"].to_pylist(), part["sold_text"].to_pylist()))
    assert sold == [(n, f"sold {n}") for n in range(1_000)]
    assert peak < size / 4


def test_memory_of_a_long_page_is_that_of_its_text(spark, monkeypatch):
    # A made-up page with more cards than are looked for together.
    count = 60_000
    body = "<main>" + "".join(
        f"<div class='proLoop'><p class='productName'><a href='/products/{n}'>Kem {n}</a></p><b data-product-id='{n}'></b></div>"
        for n in range(count)) + "</main>"
    batch = pa.RecordBatch.from_pydict({"fetch_id": [1, 2, 3], "body": [None, body, "<div class='proLoop'>"]})
    cards, peak = run_pass(spark, monkeypatch, "cards_b", batch, lambda part: [
        pc.list_value_length(part["cards"]).to_pylist(), pc.list_flatten(part["cards"])])
    lengths, found = cards
    assert lengths == [0, count, 1]
    numbers = [str(n) for n in range(count)]
    assert pc.struct_field(found, "data_product_id").to_pylist() == [*numbers, None]
    assert pc.struct_field(found, "link_text").to_pylist() == [*(f"Kem {n}" for n in numbers), None]
    assert peak < 5 * len(body)
