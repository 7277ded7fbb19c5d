"""Hand-derived panel cases: text counts, zero divisors, running totals, ratio forms."""

import datetime as dt

from strata.plans import panel
from strata.sources.tables import Tables, schema_of


def day(n):
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=n)


def deaths(spark, rows):
    full = []
    for r in rows:
        base = dict(iso_code="X", continent="Europe", location="A", date=day(0), population=1000.0,
                    total_cases=None, new_cases=None, total_deaths=None, new_deaths=None,
                    reproduction_rate=None)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, schema_of("deaths"))


def vaccinations(spark, rows):
    full = []
    for r in rows:
        base = dict(iso_code="X", continent="Europe", location="A", date=day(0),
                    total_vaccinations=None, people_vaccinated=None, new_vaccinations=None,
                    gdp_per_capita=None, median_age=None, diabetes_prevalence=None,
                    male_smokers=None, female_smokers=None)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, schema_of("vaccinations"))


def test_text_death_counts_compare_as_numbers(spark):
    d = deaths(spark, [dict(total_deaths="9", date=day(0)), dict(total_deaths="10", date=day(1))])
    r = panel.peak_deaths(d).collect()
    assert [(x.total_death_count, x.percent_population_dead) for x in r] == [(10, 1.0)]


def test_malformed_and_padded_text_counts(spark):
    d = deaths(spark, [dict(total_deaths=" 12 "), dict(total_deaths="1e3", date=day(1)),
                       dict(total_deaths="", date=day(2)), dict(total_deaths="+4", date=day(3))])
    assert panel.peak_deaths(d).first().total_death_count == 12
    bad = panel.text_measure_errors(d, vaccinations(spark, [])).collect()
    assert sorted(x.value for x in bad) == ["", "+4", "1e3"]


def test_zero_or_missing_cases_give_null_rate(spark):
    d = deaths(spark, [dict(location="Canada", total_cases=0.0, total_deaths="1"),
                       dict(location="canada ", total_cases=None, total_deaths="1", date=day(1)),
                       dict(location="Canada", total_cases=4.0, total_deaths="1", date=day(2))])
    rows = sorted(panel.daily_death_rate(d).collect(), key=lambda x: x.date)
    assert [x.death_rate for x in rows] == [None, None, 25.0]


def test_running_doses_keep_leading_nulls_and_share_ties(spark):
    d = deaths(spark, [dict(date=day(i), population=100.0) for i in range(4)])
    v = vaccinations(spark, [dict(date=day(0), new_vaccinations=None),
                             dict(date=day(1), new_vaccinations="60"),
                             dict(date=day(2), new_vaccinations=None),
                             dict(date=day(3), new_vaccinations="90")])
    r = sorted(panel.rolling_vaccination_rate(d, v).collect(), key=lambda x: x.date)
    assert [x.total_vaccinations for x in r] == [None, 60, 60, 150]
    assert [x.vaccination_rate for x in r] == [None, 60.0, 60.0, 150.0]


def test_repeated_rows_multiply_and_share_a_day_total(spark):
    d = deaths(spark, [dict(date=day(0)), dict(date=day(0))])
    v = vaccinations(spark, [dict(date=day(0), new_vaccinations="5", location="a ")])
    r = panel.rolling_vaccination_rate(d, v).collect()
    assert [x.total_vaccinations for x in r] == [10, 10]


def test_income_rate_is_ratio_of_maxima(spark):
    d = deaths(spark, [dict(continent=None, location="High income", total_deaths="5",
                            total_cases=10.0, date=day(0)),
                       dict(continent=None, location="High income", total_deaths="6",
                            total_cases=100.0, date=day(1))])
    v = vaccinations(spark, [dict(location="high income", date=day(0)),
                             dict(location="High income", date=day(1))])
    assert panel.income_death_rate(d, v).first().death_rate == 6.0


def test_regions_exclude_bands_union_world_and_keep_international(spark):
    names = ["Europe", "World", "European Union", "International", "High income"]
    d = deaths(spark, [dict(continent=None, location=n, new_deaths="1", new_cases=2.0,
                            total_deaths="1") for n in names])
    assert sorted(x.location for x in panel.regional_peak_deaths(d).collect()) == \
        ["Europe", "International"]
    assert [x.location for x in panel.regional_deaths(d).collect()] == ["Europe"]


def test_null_risk_factor_groups_are_kept(spark):
    d = deaths(spark, [dict(total_deaths="1", total_cases=2.0)])
    v = vaccinations(spark, [dict(gdp_per_capita=None)])
    r = panel.risk_factor_death_rate(d, v).collect()
    assert len(r) == 1 and r[0].gdp_per_capita is None and r[0].death_rate == 50.0


def test_location_groups_show_smallest_spelling(spark):
    d = deaths(spark, [dict(location="canada", total_cases=1.0),
                       dict(location="Canada ", total_cases=2.0, date=day(1))])
    r = panel.peak_infection(d).collect()
    assert [(x.location, x.total_infection_count) for x in r] == [("Canada ", 2.0)]


def test_global_totals_over_nothing_are_null(spark):
    d = deaths(spark, [dict(continent=None, new_cases=5.0)])
    r = panel.global_totals(d).collect()
    assert [tuple(x) for x in r] == [(None, None, None)]


def stored(spark, folder):
    """Paths of two stored tables with one matching row."""
    deaths(spark, [{}]).write.parquet(f"{folder}/deaths.parquet")
    vaccinations(spark, [dict(new_vaccinations="5")]).write.parquet(f"{folder}/vaccinations.parquet")
    return str(folder)


def broadcasts(frame):
    return "Broadcast" in frame._jdf.queryExecution().executedPlan().toString()


def test_running_doses_send_no_table_to_every_task(spark, tmp_path):
    rate = panel.rolling_vaccination_rate_job(spark, stored(spark, tmp_path))
    assert not broadcasts(rate) and [r.total_vaccinations for r in rate.collect()] == [5]


def test_stored_running_doses_send_no_table_to_every_task(spark, tmp_path):
    t = Tables(spark, stored(spark, tmp_path))
    assert not broadcasts(panel.rolling_vaccination_frame(t.deaths, t.vaccinations))


def test_view_of_running_doses_sends_no_table_to_every_task(spark, tmp_path):
    view = panel.rolling_vaccination_view_job(spark, stored(spark, tmp_path))
    assert not broadcasts(view) and [r.total_vaccinations for r in view.collect()] == [5]
