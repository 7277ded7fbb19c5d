"""Reference SQL for the rows that the flight store leaves out."""

BUILD_STORE_SQL = """
WITH good_airports AS (
    SELECT * FROM airports
    WHERE length(airport_code) = 3 AND airport_code = upper(airport_code)
      AND length(airport_name) BETWEEN 1 AND 255 AND length(airport_country) BETWEEN 1 AND 255
      AND international IS NOT NULL),
good_aircraft AS (
    SELECT * FROM aircraft
    WHERE length(aircraft_id) BETWEEN 1 AND 64 AND length(airline_name) BETWEEN 1 AND 255
      AND length(model_name) BETWEEN 1 AND 255 AND seating_capacity >= 0),
good_passengers AS (
    SELECT * FROM passengers
    WHERE length(passenger_id) <= 1000 AND length(passenger_name) BETWEEN 1 AND 255),
judged_flights AS (
    SELECT f.flight_id, CASE
        WHEN (f.flight_id IS NOT NULL AND f.source_airport <> f.dest_airport AND f.departure_time < f.arrival_time
              AND length(f.source_airport) <= 3 AND length(f.dest_airport) <= 3
              AND length(f.aircraft_id) <= 64 AND length(f.airline_name) <= 255) IS NOT TRUE THEN 'value'
        WHEN s.airport_code IS NULL OR d.airport_code IS NULL OR a.aircraft_id IS NULL THEN 'reference'
        WHEN f.airline_name <> a.airline_name
          OR (s.airport_country <> d.airport_country AND NOT (s.international AND d.international)) THEN 'rule'
        END AS reason
    FROM flights f LEFT JOIN good_airports s ON f.source_airport = s.airport_code
    LEFT JOIN good_airports d ON f.dest_airport = d.airport_code
    LEFT JOIN good_aircraft a ON f.aircraft_id = a.aircraft_id),
judged_reservations AS (
    SELECT r.*, CASE
        WHEN (flight_id IS NOT NULL AND length(passenger_id) <= 1000 AND length(passenger_name) <= 255) IS NOT TRUE
            THEN 'value'
        WHEN flight_id NOT IN (SELECT flight_id FROM judged_flights WHERE reason IS NULL)
          OR passenger_id NOT IN (SELECT passenger_id FROM good_passengers) THEN 'reference'
        END AS reason
    FROM reservations r)
SELECT 'airports' AS table_name, airport_code AS row_key, 'value' AS reason
FROM (SELECT * FROM airports EXCEPT ALL SELECT * FROM good_airports)
UNION ALL
SELECT 'aircraft', aircraft_id, 'value' FROM (SELECT * FROM aircraft EXCEPT ALL SELECT * FROM good_aircraft)
UNION ALL
SELECT 'passengers', passenger_id, 'value'
FROM (SELECT * FROM passengers EXCEPT ALL SELECT * FROM good_passengers)
UNION ALL
SELECT 'flights', flight_id::text, reason FROM judged_flights WHERE reason IS NOT NULL
UNION ALL
SELECT 'reservations', flight_id || '|' || passenger_id, coalesce(reason, 'repeated')
FROM (SELECT *, row_number() OVER (PARTITION BY flight_id, passenger_id, reason ORDER BY passenger_name) AS nth
      FROM judged_reservations)
WHERE reason IS NOT NULL OR nth > 1
"""
