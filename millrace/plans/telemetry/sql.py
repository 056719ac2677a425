"""DuckDB reference queries that the tests use to verify the telemetry lookup jobs."""

STATES_IN_BOX = """
SELECT * FROM aircraft_states
WHERE latitude BETWEEN 34.0 AND 34.5 AND longitude BETWEEN -118.5 AND -118.0"""

GROUND_LABEL_COUNTS = """
WITH counts AS (
    SELECT on_ground, count(*) AS row_count, count(altitude + velocity) AS complete_rows,
           count(*) FILTER (NOT on_ground OR on_ground AND coalesce(altitude, velocity) IS NOT NULL)
               AS training_rows
    FROM aircraft_states
    GROUP BY on_ground)
SELECT *, (SELECT count(*) = 2 FROM counts WHERE training_rows > 0) AS both_classes FROM counts"""
