-- One row per take-off report; resent copies are identical.
SELECT DISTINCT * FROM departure_feed
