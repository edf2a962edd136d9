-- One copy of each distinct flight line.
SELECT DISTINCT * FROM flight_records
