"""Readers for the stored tables, each with its declared schema.

Declaring the schema keeps the types fixed whatever the files say, lets the
Parquet reader prune to the projected columns, and lets filters on raw columns
reach the scan as pushed filters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "deaths": (
        "iso_code string, continent string, location string, date timestamp_ntz, "
        "population double, total_cases double, new_cases double, total_deaths string, "
        "new_deaths string, reproduction_rate double"),
    "vaccinations": (
        "iso_code string, continent string, location string, date timestamp_ntz, "
        "total_vaccinations string, people_vaccinated string, new_vaccinations string, "
        "gdp_per_capita double, median_age double, diabetes_prevalence double, "
        "male_smokers double, female_smokers double"),
    "housing": (
        "UniqueID bigint, ParcelID string, LandUse string, PropertyAddress string, "
        "SaleDate timestamp_ntz, SalePrice double, LegalReference string, SoldAsVacant string, "
        "OwnerName string, OwnerAddress string, Acreage double, TaxDistrict string, "
        "LandValue double, BuildingValue double, TotalValue double, YearBuilt double, "
        "Bedrooms double, FullBath double, HalfBath double"),
    "movies": (
        "name string, rating string, genre string, year bigint, released string, score double, "
        "votes double, director string, writer string, star string, country string, "
        "budget double, gross double, company string, runtime double"),
    "listing_pages": (
        "page_id bigint, captured_at timestamp_ntz, search_query string, html string"),
    "airports": (
        "airport_code string, airport_name string, airport_country string, international boolean"),
    "aircraft": (
        "aircraft_id string, airline_name string, model_name string, seating_capacity int"),
    "flights": (
        "flight_id bigint, airline_name string, source_airport string, dest_airport string, "
        "aircraft_id string, departure_time timestamp_ntz, arrival_time timestamp_ntz"),
    "passengers": "passenger_id string, passenger_name string",
    "reservations": "flight_id bigint, passenger_id string, passenger_name string",
    "change_lines": "file_name string, line_no bigint, line string",
    "daily_change_lines": "file_name string, line_no bigint, line string",
}


def column_names(name: str) -> list[str]:
    """Column names of a stored table, in order (needs no running session)."""
    return [part.strip().split(" ", 1)[0] for part in SCHEMAS[name].split(",")]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All rows of a stored table under ``base_dir``, typed by its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def content_key(frame: DataFrame) -> str:
    """A short text that changes with the rows of ``frame``, but not with their order or the files they lie in."""
    row = F.xxhash64(*frame.columns)
    n, total = frame.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).first()
    return f"{n}:{total}"


def source_files(frame: DataFrame) -> list[tuple[int, str, int]]:
    """(time of change, path, size) of the files that ``frame`` is read from, the oldest first. No row is read."""
    context = frame.sparkSession.sparkContext
    found = []
    for path in frame.inputFiles():
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        status = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((status.getModificationTime(), path.toString(), status.getLen()))
    return sorted(found)


def source_key(frame: DataFrame) -> str:
    """A short text that changes with the files that ``frame`` is read from; with its content if there are none."""
    files = source_files(frame)
    return hashlib.sha1(repr(files).encode()).hexdigest() if files else content_key(frame)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).deaths``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
