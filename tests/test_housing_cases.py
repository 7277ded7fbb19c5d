"""Hand-derived housing cases: peer filling, address splitting, recoding, de-duplication."""

import datetime as dt

from strata.functions.columns import part_from_right, recode_yes_no, split_first
from strata.plans import housing
from strata.sources.tables import schema_of


def sales(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in schema_of("housing").fieldNames()}
        base.update(dict(ParcelID="P1", LandUse="L", SaleDate=dt.datetime(2015, 1, 1),
                         SalePrice=100.0, LegalReference="R1"))
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, schema_of("housing"))


def test_peers_and_fill(spark):
    h = sales(spark, [dict(UniqueID=1, PropertyAddress=None, LegalReference="a"),
                      dict(UniqueID=2, PropertyAddress="B", LegalReference="b"),
                      dict(UniqueID=3, PropertyAddress="A", LegalReference="c")])
    peers = housing.address_peers(h).collect()
    assert sorted((r.UniqueID, r.peer_unique_id, r.proposed_address) for r in peers) == \
        [(1, 2, "B"), (1, 3, "A")]
    filled = {r.UniqueID: r.PropertyAddress for r in housing.fill_addresses(h).collect()}
    assert filled == {1: "B", 2: "B", 3: "A"}


def test_parcel_without_any_address_stays_null(spark):
    h = sales(spark, [dict(UniqueID=1, PropertyAddress=None), dict(UniqueID=2, PropertyAddress=None,
                                                                  LegalReference="x")])
    assert [r.PropertyAddress for r in housing.fill_addresses(h).collect()] == [None, None]


def test_split_first(spark):
    df = spark.createDataFrame([("1 ELM ST, TOWN",), ("1 ELM ST",), ("X,",), (None,)], "a string")
    street, city = split_first("a")
    got = [tuple(r) for r in df.select(street, city).collect()]
    assert got == [("1 ELM ST", " TOWN"), ("1 ELM ST", None), ("X", ""), (None, None)]


def test_part_from_right(spark):
    df = spark.createDataFrame([("A, B, C",), ("A, B",), ("1 ST. X, B, C",), ("A,B,C,D,E",)], "a string")
    got = [tuple(r) for r in df.select(*[part_from_right("a", n) for n in (3, 2, 1)]).collect()]
    assert got == [("A", " B", " C"), (None, "A", " B"), (" X", " B", " C"), (None, None, None)]


def test_recode(spark):
    df = spark.createDataFrame([("Y",), ("n",), ("Yes",), (None,), ("N ",)], "v string")
    assert [r[0] for r in df.select(recode_yes_no("v")).collect()] == ["Yes", "No", "Yes", None, "No"]


def test_value_counts_null_group_counts_zero(spark):
    h = sales(spark, [dict(UniqueID=i, SoldAsVacant=v) for i, v in enumerate(["Y", "Y", None, "y "])])
    got = {r.SoldAsVacant: r.n for r in housing.sold_as_vacant_counts(h).collect()}
    assert got == {"Y": 3, None: 0}


def test_duplicate_with_null_address_keeps_lower_id(spark):
    h = sales(spark, [dict(UniqueID=5, PropertyAddress="1 MAIN ST, CITY"),
                      dict(UniqueID=9, PropertyAddress=None,
                           SaleDate=dt.datetime(2015, 1, 1, 13, 30), LegalReference="r1 "),
                      dict(UniqueID=7, PropertyAddress="1 main st, city ", SalePrice=99.0)])
    kept = sorted(r.UniqueID for r in housing.remove_duplicates(h).collect())
    assert kept == [5, 7]
    dups = housing.duplicates(h).collect()
    assert [(r.UniqueID, r.row_num) for r in dups] == [(9, 2)]
    cleaned = housing.clean(h).orderBy("UniqueID").collect()
    assert [r.PropertySplitCity for r in cleaned] == [" CITY", " city "]
    assert cleaned[0].SaleDateConverted == dt.date(2015, 1, 1)
