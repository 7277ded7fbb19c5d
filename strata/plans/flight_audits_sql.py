"""Reference SQL (DuckDB dialect) stating what each flight-store audit returns."""

_TABLE_COLUMNS = {
    "airports": ["airport_code", "airport_name", "airport_country", "international"],
    "aircraft": ["aircraft_id", "airline_name", "model_name", "seating_capacity"],
    "flights": ["flight_id", "airline_name", "source_airport", "dest_airport", "aircraft_id",
                "departure_time", "arrival_time"],
    "passengers": ["passenger_id", "passenger_name"],
    "reservations": ["flight_id", "passenger_id", "passenger_name"],
}
_KEYS = {"airports": "airport_code", "aircraft": "aircraft_id",
         "flights": "CAST(flight_id AS VARCHAR)", "passengers": "passenger_id",
         "reservations": "CAST(flight_id AS VARCHAR) || '|' || passenger_id"}

NOT_NULL_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t, cols in _TABLE_COLUMNS.items() for c in cols) + ") WHERE n_null > 0"

UNIQUE_KEYS_SQL = """
SELECT 'airports' AS table_name, airport_code AS key_text, count(*) AS n FROM airports
  WHERE airport_code IS NOT NULL GROUP BY airport_code HAVING count(*) > 1
UNION ALL SELECT 'aircraft', aircraft_id, count(*) FROM aircraft
  WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id HAVING count(*) > 1
UNION ALL SELECT 'flights', CAST(flight_id AS VARCHAR), count(*) FROM flights
  WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) > 1
UNION ALL SELECT 'passengers', passenger_id, count(*) FROM passengers
  WHERE passenger_id IS NOT NULL GROUP BY passenger_id HAVING count(*) > 1
UNION ALL SELECT 'reservations', CAST(flight_id AS VARCHAR) || '|' || passenger_id, count(*)
  FROM reservations WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL
  GROUP BY flight_id, passenger_id HAVING count(*) > 1"""

_CHECKS = [
    ("airports", "code_length", "length(airport_code) = 3"),
    ("airports", "code_upper", "airport_code = upper(airport_code)"),
    ("airports", "name_nonempty", "length(airport_name) > 0"),
    ("airports", "country_nonempty", "length(airport_country) > 0"),
    ("aircraft", "id_nonempty", "length(aircraft_id) > 0"),
    ("aircraft", "airline_nonempty", "length(airline_name) > 0"),
    ("aircraft", "model_nonempty", "length(model_name) > 0"),
    ("aircraft", "capacity_nonnegative", "seating_capacity >= 0"),
    ("flights", "distinct_airports", "source_airport <> dest_airport"),
    ("flights", "departure_before_arrival", "departure_time < arrival_time"),
    ("passengers", "name_nonempty", "length(passenger_name) > 0"),
]

CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_KEYS[t]} AS row_key, '{rule}' AS rule FROM {t} WHERE NOT ({test})"
    for t, rule, test in _CHECKS)

_LIMITS = [
    ("airports", "airport_code", 3), ("airports", "airport_name", 255),
    ("airports", "airport_country", 255),
    ("aircraft", "aircraft_id", 64), ("aircraft", "airline_name", 255),
    ("aircraft", "model_name", 255),
    ("flights", "airline_name", 255), ("flights", "source_airport", 3),
    ("flights", "dest_airport", 3), ("flights", "aircraft_id", 64),
    ("passengers", "passenger_id", 1000), ("passengers", "passenger_name", 255),
    ("reservations", "passenger_id", 1000), ("reservations", "passenger_name", 255),
]

TEXT_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_KEYS[t]} AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length, {n} AS max_length FROM {t} WHERE length({c}) > {n}"
    for t, c, n in _LIMITS)

FOREIGN_KEYS_SQL = """
SELECT 'source_airport' AS fk, 'flights' AS table_name, CAST(flight_id AS VARCHAR) AS row_key,
       source_airport AS missing_value
FROM flights WHERE source_airport IS NOT NULL
  AND source_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
UNION ALL
SELECT 'dest_airport', 'flights', CAST(flight_id AS VARCHAR), dest_airport
FROM flights WHERE dest_airport IS NOT NULL
  AND dest_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
UNION ALL
SELECT 'aircraft', 'flights', CAST(flight_id AS VARCHAR), aircraft_id
FROM flights WHERE aircraft_id IS NOT NULL
  AND aircraft_id NOT IN (SELECT aircraft_id FROM aircraft WHERE aircraft_id IS NOT NULL)
UNION ALL
SELECT 'flight', 'reservations', CAST(flight_id AS VARCHAR) || '|' || passenger_id,
       CAST(flight_id AS VARCHAR)
FROM reservations WHERE flight_id IS NOT NULL
  AND flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)
UNION ALL
SELECT 'passenger', 'reservations', CAST(flight_id AS VARCHAR) || '|' || passenger_id,
       passenger_id
FROM reservations WHERE passenger_id IS NOT NULL
  AND passenger_id NOT IN (SELECT passenger_id FROM passengers WHERE passenger_id IS NOT NULL)"""

INTERNATIONAL_SQL = """
SELECT f.flight_id, f.source_airport, f.dest_airport, s.airport_country AS source_country,
       d.airport_country AS dest_country
FROM flights f JOIN airports s ON f.source_airport = s.airport_code
JOIN airports d ON f.dest_airport = d.airport_code
WHERE s.airport_country <> d.airport_country AND NOT (s.international AND d.international)"""

AIRLINE_MATCH_SQL = """
SELECT f.flight_id, f.aircraft_id, f.airline_name AS flight_airline, a.airline_name AS aircraft_airline
FROM flights f JOIN aircraft a ON f.aircraft_id = a.aircraft_id
WHERE f.airline_name <> a.airline_name"""

_BOOKED = "(SELECT flight_id, count(*) AS n FROM reservations GROUP BY flight_id)"

FLIGHT_CAPACITY_SQL = f"""
SELECT f.flight_id, f.aircraft_id, coalesce(b.n, 0) AS booked, a.seating_capacity
FROM flights f JOIN aircraft a ON f.aircraft_id = a.aircraft_id
LEFT JOIN {_BOOKED} b ON b.flight_id = f.flight_id
WHERE coalesce(b.n, 0) > a.seating_capacity"""

RESERVATION_CAPACITY_SQL = f"""
SELECT f.flight_id, f.aircraft_id, b.n AS booked, a.seating_capacity
FROM flights f JOIN aircraft a ON f.aircraft_id = a.aircraft_id
JOIN {_BOOKED} b ON b.flight_id = f.flight_id
WHERE b.n > a.seating_capacity"""

_LEGS = """
SELECT *,
  lag(flight_id) OVER w AS prev_flight_id, lag(dest_airport) OVER w AS prev_dest_airport,
  lag(arrival_time) OVER w AS prev_arrival_time,
  lead(flight_id) OVER w AS next_flight_id, lead(source_airport) OVER w AS next_source_airport,
  lead(departure_time) OVER w AS next_departure_time, lead(arrival_time) OVER w AS next_arrival_time
FROM flights WINDOW w AS (PARTITION BY aircraft_id ORDER BY arrival_time, flight_id)"""


def _minutes(a: str, b: str) -> str:
    return f"(CAST(date_diff('microsecond', {a}, {b}) AS DOUBLE) / 60000000.0)"


LEG_NEIGHBOURS_SQL = f"""
SELECT flight_id, aircraft_id, prev_flight_id, prev_dest_airport, prev_arrival_time,
       next_flight_id, next_source_airport, next_departure_time, next_arrival_time,
       {_minutes('prev_arrival_time', 'departure_time')} AS gap_before_minutes,
       {_minutes('arrival_time', 'next_departure_time')} AS gap_after_minutes
FROM ({_LEGS})"""

PREVIOUS_LEG_SQL = f"""
SELECT * FROM (
  SELECT flight_id, aircraft_id, prev_flight_id,
         {_minutes('prev_arrival_time', 'departure_time')} AS gap_minutes,
         {_minutes('prev_arrival_time', 'departure_time')} < 60 AS short_gap,
         source_airport <> prev_dest_airport AS wrong_airport
  FROM ({_LEGS}) WHERE prev_flight_id IS NOT NULL)
WHERE short_gap OR wrong_airport"""

NEXT_LEG_SQL = f"""
SELECT * FROM (
  SELECT flight_id, aircraft_id, next_flight_id,
         {_minutes('arrival_time', 'next_arrival_time')} AS gap_minutes,
         {_minutes('arrival_time', 'next_arrival_time')} < 60 AS short_gap,
         next_source_airport <> dest_airport AS wrong_airport
  FROM ({_LEGS}) WHERE next_flight_id IS NOT NULL)
WHERE short_gap OR wrong_airport"""

PASSENGER_NAME_SQL = """
SELECT passenger_id, count(DISTINCT passenger_name) AS n_names FROM reservations
GROUP BY passenger_id HAVING count(DISTINCT passenger_name) > 1"""

PASSENGER_NAME_COUNTS_SQL = """
SELECT passenger_id, count(DISTINCT passenger_name) AS n_names, count(*) AS n_reservations
FROM reservations GROUP BY passenger_id"""

BOOKINGS_PER_FLIGHT_SQL = "SELECT flight_id, count(*) AS n_bookings FROM reservations GROUP BY flight_id"

# CSV fields of a change line, quotes removed (comma separator, doubled quotes inside).
CSV_FIELDS = ("list_transform(regexp_extract_all(line, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
              "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
              "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)")

DELETE_RESTRICT_SQL = f"""
WITH p AS (SELECT file_name, line_no, {CSV_FIELDS} AS fields FROM change_lines
           WHERE ends_with(file_name, '_flights.csv') AND NOT regexp_full_match(line, '\\s*')),
d AS (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(trim(fields[2], ' '), '-?[0-9]+')
                  THEN TRY_CAST(trim(fields[2], ' ') AS BIGINT) END AS flight_id
      FROM p WHERE len(fields) = 2 AND upper(trim(fields[1], ' ')) = 'DELETE')
SELECT d.file_name, d.line_no, d.flight_id, b.n AS n_reservations
FROM d JOIN {_BOOKED} b ON b.flight_id = d.flight_id"""
