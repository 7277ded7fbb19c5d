"""The streamed price table against a plain maximum, with stops, late pages and copies. All pages are made up for the test."""

import datetime as dt
import random

from strata.session import scratch_path
from strata.sources.tables import schema_of
from strata.streaming.latest_prices import parts_of, run_to_date


def page(prices):
    names = "".join(f'<span class="market_listing_item_name">{item}</span>' for item, _ in prices)
    return names + "".join(f'<span class="normal_price" data-currency="1">{price}</span>' for _, price in prices)


def test_parts_cover_every_batch_once():
    for n in range(1, 70):
        assert sum(part & -part for part in parts_of(n)) == n


def test_prices_are_those_of_the_latest_listing(spark):
    rng, path = random.Random(2), scratch_path(spark, "prices")
    want, pages = {}, []
    for i in range(28):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(12))
        prices = [(rng.choice("abcd"), rng.choice(["$1.50 USD", "$2,000.00 USD", "3 EUR", "$0.10 USD"])) for _ in range(3)]
        pages.append((i, at, "q", page(prices)))
        for pos, (item, price) in enumerate(prices):
            if price != "3 EUR":
                want[item] = max(want.get(item, ()), (at, i, pos, float(price[1:-4].replace(",", ""))))
    pages += pages[:4]
    for stop in range(0, len(pages), 16):
        for start in range(stop, min(stop + 16, len(pages)), 4):
            spark.createDataFrame(pages[start:start + 4], schema_of("listing_pages")).coalesce(1).write.mode("append").parquet(f"{path}/in")
        found = run_to_date(spark, f"{path}/in", f"{path}/out", f"{path}/checkpoint", max_files=1)
    assert {row.item: (row.captured_at, row.page_id, row.pos, float(row.price_usd)) for row in found.collect()} == want
