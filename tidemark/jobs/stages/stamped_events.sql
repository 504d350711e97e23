-- The named events, stamped with the run that loads them.
SELECT *, :run_at AS snapshot_loaded_at FROM {stage_2}
