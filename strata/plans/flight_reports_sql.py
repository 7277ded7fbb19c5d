"""Reference SQL (DuckDB dialect) stating what each flight report returns."""

_BOOKED = "(SELECT flight_id, count(*) AS n FROM reservations GROUP BY flight_id)"
_MINUTES = "(CAST(date_diff('microsecond', f.departure_time, f.arrival_time) AS DOUBLE) / 60000000.0)"

FLIGHT_REPORT_SQL = f"""
SELECT f.flight_id, f.airline_name, f.source_airport, f.dest_airport, f.departure_time,
       f.arrival_time, {_MINUTES} AS duration_minutes, f.aircraft_id, a.model_name,
       a.seating_capacity, coalesce(b.n, 0) AS seats_full
FROM flights f JOIN aircraft a ON f.aircraft_id = a.aircraft_id AND f.airline_name = a.airline_name
LEFT JOIN {_BOOKED} b ON b.flight_id = f.flight_id
ORDER BY f.departure_time"""

AIRCRAFT_REPORT_SQL = f"""
SELECT a.aircraft_id, a.airline_name, a.model_name, count(*) AS num_flights,
       CAST(sum(date_diff('microsecond', f.departure_time, f.arrival_time)) AS DOUBLE)
         / 3600000000.0 AS flight_hours,
       CAST(sum(coalesce(b.n, 0)) AS DOUBLE) / count(*) AS avg_seats_full, a.seating_capacity
FROM aircraft a JOIN flights f ON f.aircraft_id = a.aircraft_id AND f.airline_name = a.airline_name
LEFT JOIN {_BOOKED} b ON b.flight_id = f.flight_id
GROUP BY a.aircraft_id, a.airline_name, a.model_name, a.seating_capacity
ORDER BY a.aircraft_id"""

ITINERARY_SQL = f"""
SELECT r.passenger_id, f.flight_id, f.airline_name, f.source_airport, f.dest_airport,
       f.departure_time, f.arrival_time, {_MINUTES} AS duration_minutes, f.aircraft_id,
       a.model_name
FROM reservations r JOIN flights f ON r.flight_id = f.flight_id
JOIN aircraft a ON f.aircraft_id = a.aircraft_id AND f.airline_name = a.airline_name"""

PASSENGER_STATUS_SQL = f"""
WITH ids AS (SELECT passenger_id FROM passengers UNION SELECT passenger_id FROM reservations),
legs AS (SELECT passenger_id, count(*) AS n FROM ({ITINERARY_SQL}) GROUP BY passenger_id)
SELECT i.passenger_id, p.passenger_name, coalesce(l.n, 0) AS n_flights,
       CASE WHEN p.passenger_id IS NULL THEN 'unknown'
            WHEN coalesce(l.n, 0) = 0 THEN 'no reservations' ELSE 'booked' END AS status
FROM ids i LEFT JOIN passengers p ON p.passenger_id = i.passenger_id
LEFT JOIN legs l ON l.passenger_id = i.passenger_id"""
