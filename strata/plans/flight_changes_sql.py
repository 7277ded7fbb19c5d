"""Reference SQL (DuckDB dialect) for the loader queries DuckDB can state directly."""

from strata.plans.flight_audits_sql import CSV_FIELDS

PARSE_CHANGE_LINES_SQL = f"""
WITH p AS (
  SELECT file_name, line_no, {CSV_FIELDS} AS fields,
         regexp_extract(file_name, '_([^_]*)\\.csv$', 1) AS kind
  FROM change_lines WHERE NOT regexp_full_match(line, '\\s*')),
a AS (SELECT *, CASE WHEN kind IN ('flights', 'reservations') THEN upper(trim(fields[1], ' ')) END AS action
      FROM p)
SELECT file_name, line_no, kind, action, CAST(len(fields) AS INTEGER) AS n_fields, fields,
       coalesce(CASE WHEN kind IN ('airports', 'aircraft') THEN len(fields) = 4
                     WHEN kind = 'flights' THEN (action = 'DELETE' AND len(fields) = 2)
                                             OR (action IN ('CREATE', 'UPDATE') AND len(fields) = 8)
                     WHEN kind = 'reservations' THEN action IN ('CREATE', 'DELETE') AND len(fields) = 4
                     ELSE false END, false) AS layout_ok
FROM a ORDER BY file_name, line_no"""

REGISTER_NEW_PASSENGERS_SQL = f"""
WITH p AS (SELECT file_name, line_no, {CSV_FIELDS} AS fields FROM change_lines
           WHERE ends_with(file_name, '_reservations.csv') AND NOT regexp_full_match(line, '\\s*')),
c AS (SELECT file_name, line_no, fields[3] AS passenger_id, fields[4] AS passenger_name FROM p
      WHERE len(fields) = 4 AND upper(trim(fields[1], ' ')) = 'CREATE'),
n AS (SELECT passenger_id, arg_min(passenger_name, (file_name, line_no)) AS passenger_name FROM c
      WHERE passenger_id NOT IN (SELECT passenger_id FROM passengers WHERE passenger_id IS NOT NULL)
      GROUP BY passenger_id)
SELECT passenger_id, passenger_name FROM passengers
UNION ALL SELECT passenger_id, passenger_name FROM n"""
