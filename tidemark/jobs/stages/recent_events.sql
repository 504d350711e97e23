-- The events updated within the lookback. Clocks can run ahead, so there is no upper bound.
SELECT * EXCEPT (landed_at) FROM {source_events} WHERE updated_at >= :updated_since
