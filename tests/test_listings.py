"""Listing extraction from stored pages: parsing rules, pairing, rejects, the price
log round trip, price changes against a brute-force replay, and the stream."""

import datetime as dt
import tempfile

import pandas as pd
import pyarrow as pa

from strata.plans import listings as L
from strata.sources import html_elements
from strata.sources.html_elements import Selector, element_texts
from strata.sources.tables import Tables, schema_of
from strata.streaming import listings_stream as S

# Made-up pages for the tests, shaped like stored market search pages.
ITEM = '<span class="market_listing_item_name" style="c">{}</span>'
PRICE = ('<span class="normal_price">Starting at:<br/>'
         '<span class="normal_price" data-price="1" data-currency="1">{}</span>'
         '<span class="sale_price">$0.01 USD</span></span>')
HEADER = ('<script>var x = "<span class=\\"market_listing_item_name\\">s</span>";</script>'
          '<!-- <span class="market_listing_item_name">c</span> -->'
          '<span class="normal_price">Wallet: <span class="normal_price" data-currency="3">0,00€</span></span>')


def page(items, prices):
    return "<html><body>" + HEADER + "".join(
        PRICE.format(p) for p in prices) + "".join(ITEM.format(i) for i in items) + "</body></html>"


def test_element_rules():
    html = ('<div><span class="a b">x <b>y</b> &amp; z</span>'
            '<SPAN class="b"> <span class="b">in</span> out\n</SPAN>'
            '<span class="bb">no</span><span class="b" data-k="1">k'
            '<!-- <span class="b">c</span> --></div>')
    assert element_texts(html, [Selector("span", "b")]) == [["x y & z", "in out", "in", "k"]]
    assert element_texts(html, [Selector("span", "b", {"data-k": "1"})]) == [["k"]]
    assert element_texts("<p><span class=b>open", [Selector("span", "b")]) == [["open"]]


def test_tags_are_read_as_browsers_do():
    """Made-up markup: a slash does not close a span, titles and text areas hold text, scripts in them included."""
    b = [Selector("span", "b")]
    assert element_texts('<div><span class="b"/>Text</div>after', b) == [["Text"]]
    assert element_texts('<title>a <script> <span class="b">c</span></title><span class="b">d</span>', b) == [["d"]]
    assert element_texts('<span class="b"><textarea>x <i>y</i><!--z--></textarea></span>', b) == [["x <i>y</i><!--z-->"]]
    assert element_texts('<svg><g class="c"/>no</svg><span class="b">t<svg/>u</span>v', [Selector("g", "c"), *b]) == [[""], ["tu"]]


def test_pairing_short_pages_and_nested_prices(spark):
    rows = [(1, dt.datetime(2026, 5, 1, 4, 16, 22), "q", page(["A &amp; B", "\n  C  \n"],
                                                              ["$1.00 USD", "$2.00 USD", "$9 USD"])),
            (2, dt.datetime(2026, 5, 2), "q", page(["D", "E"], ["$3.00 USD"])),
            (2, dt.datetime(2026, 5, 2), "q", page(["D", "E"], ["$3.00 USD"])),
            (3, dt.datetime(2026, 5, 3), "q", "<html>error</html>")]
    pages = spark.createDataFrame(rows, schema_of("listing_pages"))
    got = [(r.page_id, r.pos, r.item, r.price, r.captured_text)
           for r in L.extract_listings(pages).orderBy("page_id", "pos").collect()]
    assert got == [(1, 0, "A & B", "$1.00 USD", "01/05/2026 04:16:22"),
                   (1, 1, "C", "$2.00 USD", "01/05/2026 04:16:22")]
    rejects = [(r.page_id, r.n_items, r.n_prices) for r in L.page_rejects(pages).collect()]
    assert rejects == [(2, 2, 1)]


def test_price_log_round_trip(spark, sf001):
    pages = Tables(spark, sf001).listing_pages
    path = tempfile.mkdtemp(prefix="strata-log-") + "/log"
    back = L.price_history(spark, pages, path)
    want = L.price_log_rows(L.extract_listings(pages))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    rows = back.collect()
    keys = [(r.Item, dt.datetime.strptime(r.Datetime, "%d/%m/%Y %H:%M:%S")) for r in rows]
    assert keys == sorted(keys)


def test_price_changes_match_brute_force(spark, sf001):
    listings = L.extract_listings(Tables(spark, sf001).listing_pages)
    got = sorted((r.item, r.page_id, r.pos, r.previous_price, r.price_usd)
                 for r in L.price_changes(listings).collect())
    pdf = listings.toPandas()
    pdf["usd"] = L_price(pdf["price"])
    pdf = pdf.dropna(subset=["usd"]).sort_values(["item", "captured_at", "page_id", "pos"])
    want = []
    for item, g in pdf.groupby("item", sort=False):
        prev = None
        for r in g.itertuples():
            if prev is not None and r.usd != prev:
                want.append((item, r.page_id, r.pos, prev, r.usd))
            prev = r.usd
    assert got == sorted(want)


def L_price(prices: pd.Series):
    import decimal
    import re
    out = []
    for p in prices:
        m = re.fullmatch(r"\$([0-9][0-9,]*(\.[0-9]+)?) USD", p or "")
        out.append(decimal.Decimal(m.group(1).replace(",", "")).quantize(decimal.Decimal("0.01"))
                   if m else None)
    return out


def test_stream_equals_batch_across_restarts(spark, sf001):
    pages = Tables(spark, sf001).listing_pages
    src = tempfile.mkdtemp(prefix="strata-src-")
    ids = [r.page_id for r in pages.select("page_id").distinct().orderBy("page_id").collect()]
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    work = tempfile.mkdtemp(prefix="strata-stream-")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    # Arrivals: first third, then the rest plus a repeat of a page already seen.
    pages.where(f"page_id <= {cut1}").write.parquet(f"{src}/a")
    S.run_to_date(spark, f"{src}/*", out, ckpt)
    pages.where(f"page_id > {cut1} and page_id <= {cut2}").write.parquet(f"{src}/b")
    pages.where(f"page_id = {ids[0]}").write.parquet(f"{src}/c")
    S.run_to_date(spark, f"{src}/*", out, ckpt)
    pages.where(f"page_id > {cut2}").write.parquet(f"{src}/d")
    got = S.run_to_date(spark, f"{src}/*", out, ckpt)
    again = S.run_to_date(spark, f"{src}/*", out, ckpt)
    want = L.extract_listings(pages)
    assert got.count() == want.count() == again.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    log = S.log_folder(spark, out, ckpt)
    assert S.read_log(spark, log).count() == want.count()
    assert S.read_rejects(spark, log).count() == L.page_rejects(pages).count()


def test_nested_elements_with_equal_text():
    """Made-up pages: the inner element closes, or both are left open, while their texts are equal."""
    from strata.sources.html_elements import Selector, element_texts
    span = [Selector("span")]
    assert element_texts("<span><span>a</span>b</span>c", span) == [["ab", "a"]]
    assert element_texts("<div><span><span>a</div>b", span) == [["a", "a"]]
    assert element_texts("<span><b><span></b>x</span>y", span) == [["x", ""]]


def test_stored_stream_reads_only_pages_added_later(spark, sf001):
    """The page table grows by a file between two runs; a table written anew is read from the start."""
    pages = Tables(spark, sf001).listing_pages
    folder = tempfile.mkdtemp(prefix="strata-pages-")
    table = f"{folder}/listing_pages.parquet"
    pages.where("page_id < 60").coalesce(1).write.parquet(table)
    S.stream_listings_job(spark, folder)
    pages.where("page_id >= 60").coalesce(1).write.mode("append").parquet(table)
    found = S.stream_listings_job(spark, folder)
    batches = {path.rsplit("/batch=", 1)[1].split("/")[0] for path in found.inputFiles()}
    expected = L.extract_listings_job(spark, folder)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert batches == {"0", "1"}


def test_pages_are_parsed_in_small_pieces():
    html = '<span class="x">a</span>'
    batch = pa.RecordBatch.from_pydict({"page_id": [None, *range(1 << 60, (1 << 60) + 299)], "html": [None] + [html] * 299})
    pieces = list(html_elements.texts_in_batches([batch], [html_elements.Selector("span", "x")], ["texts"], ["page_id"]))
    assert max(piece.num_rows for piece in pieces) <= html_elements.SLICE_PAGES
    rows = [row for piece in pieces for row in piece.to_pylist()]
    assert [row["page_id"] for row in rows] == batch.column("page_id").to_pylist()
    assert [row["texts"] for row in rows] == [[]] + [["a"]] * 299
