"""Reference SQL (DuckDB dialect) stating what each film job returns."""

_COLS = ["name", "rating", "genre", "year", "released", "score", "votes", "director", "writer",
         "star", "country", "budget", "gross", "company", "runtime"]
_DOUBLES = {"score", "votes", "budget", "gross", "runtime"}
_TRUNC = {"budget", "gross", "votes", "runtime"}
VARIABLES = ["year", "score", "votes", "budget", "gross", "runtime", "yearcorrect"]


def _missing(c: str) -> str:
    # NaN is tested on the text form: a plain isnan() filter can be pushed into the
    # Parquet scan, where row-group statistics skip NaN rows.
    if c in _DOUBLES:
        return f"({c} IS NULL OR lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"
    return f"({c} IS NULL)"


_ANY_MISSING = " OR ".join(_missing(c) for c in _COLS)

_YEAR = ("TRY_CAST(list_filter(regexp_split_to_array(released, '\\s+'), "
         "lambda t: regexp_full_match(t, '[0-9]+'))[-1] AS BIGINT)")

_COMPLETE = ("SELECT " + ", ".join(f"CAST(trunc({c}) AS BIGINT) AS {c}" if c in _TRUNC else c
                                   for c in _COLS)
             + f" FROM movies WHERE NOT ({_ANY_MISSING})")

_CLEAN = f"SELECT *, {_YEAR} AS yearcorrect FROM (SELECT DISTINCT * FROM ({_COMPLETE}))"

CLEAN_MOVIES_SQL = _CLEAN + " ORDER BY gross DESC"

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{'double' if c in _DOUBLES else ('bigint' if c == 'year' else 'string')}'"
    f" AS data_type, count(*) FILTER (WHERE {_missing(c)}) AS n_missing FROM movies"
    for c in _COLS)

INCOMPLETE_ROW_COUNT_SQL = (f"SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_ANY_MISSING})"
                            f" AS n_incomplete FROM movies")

DUPLICATE_ROW_COUNT_SQL = f"""
SELECT count(*) AS n_complete,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_COMPLETE}))) AS n_duplicates
FROM ({_COMPLETE})"""


def _r(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


_PAIRS = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, (SELECT {_r(a, b)} FROM c) AS r"
    for a in VARIABLES for b in VARIABLES)

CORR_PAIRS_SQL = f"WITH c AS ({_CLEAN}) SELECT * FROM ({_PAIRS}) ORDER BY r DESC"

CORR_WITH_GROSS_SQL = (f"WITH c AS ({_CLEAN}) SELECT var_a AS variable, r FROM ({_PAIRS}) "
                       f"WHERE var_b = 'gross' ORDER BY r DESC")

CORR_MATRIX_SQL = f"""
WITH c AS ({_CLEAN}), p AS ({_PAIRS})
SELECT var_a AS variable, {', '.join(f"max(r) FILTER (WHERE var_b = '{v}') AS {v}" for v in VARIABLES)}
FROM p GROUP BY var_a"""

BUDGET_GROSS_FIT_SQL = f"""
WITH c AS ({_CLEAN})
SELECT CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0
            THEN regr_sxy(gross, budget) / regr_sxx(gross, budget) END AS slope,
       CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0
            THEN regr_avgy(gross, budget) - regr_sxy(gross, budget) / regr_sxx(gross, budget)
                 * regr_avgx(gross, budget) END AS intercept,
       CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0
                 AND regr_syy(gross, budget) > 0
            THEN pow(regr_sxy(gross, budget) / sqrt(regr_sxx(gross, budget)
                     * regr_syy(gross, budget)), 2) END AS r2,
       regr_count(gross, budget) AS n
FROM c"""

BUDGET_GROSS_GRID_SQL = f"""
WITH c AS ({_CLEAN}),
b AS (SELECT min(budget) xmin, max(budget) xmax, min(gross) ymin, max(gross) ymax FROM c)
SELECT CAST(CASE WHEN xmax = xmin THEN 0
                 ELSE least(floor(CAST(budget - xmin AS DOUBLE) / CAST(xmax - xmin AS DOUBLE) * 20), 19)
            END AS INTEGER) AS x_bin,
       CAST(CASE WHEN ymax = ymin THEN 0
                 ELSE least(floor(CAST(gross - ymin AS DOUBLE) / CAST(ymax - ymin AS DOUBLE) * 20), 19)
            END AS INTEGER) AS y_bin,
       count(*) AS n
FROM c, b GROUP BY x_bin, y_bin"""

TOP_GROSSING_SQL = f"""
WITH c AS ({_CLEAN})
SELECT CAST(row_number() OVER (ORDER BY gross DESC, name, year, released, budget) AS INTEGER) AS rank,
       name, year, released, budget, gross
FROM c ORDER BY gross DESC, name, year, released, budget LIMIT 5"""

RELEASE_YEAR_SQL = f"SELECT name, year, released, {_YEAR} AS yearcorrect FROM movies"

GROSS_BY_DECADE_SQL = f"""
WITH c AS ({_CLEAN})
SELECT CAST(floor(yearcorrect / 10) * 10 AS BIGINT) AS decade, count(*), CAST(sum(gross) AS BIGINT), CAST(sum(budget) AS BIGINT)
FROM c GROUP BY decade"""

ATTRIBUTE_EFFECTS_SQL = f"WITH c AS ({_CLEAN}), m AS (SELECT avg(gross) AS mean, count(*) AS n FROM c), " + """
long AS (UNPIVOT (SELECT gross, rating, genre, director, writer, star, country, company FROM c)
         ON rating, genre, director, writer, star, country, company INTO NAME attribute VALUE value),
means AS (SELECT *, avg(gross) OVER (PARTITION BY attribute, value) AS own FROM long),
sums AS (SELECT attribute, count(DISTINCT value) AS k, sum((gross - own) ** 2) AS w, sum((gross - mean) ** 2) AS t, any_value(n) AS n
         FROM means, m GROUP BY attribute)
SELECT attribute, k, 1 - w / t, CASE WHEN n > k THEN 1 - (w / (n - k)) / (t / (n - 1)) END FROM sums"""
