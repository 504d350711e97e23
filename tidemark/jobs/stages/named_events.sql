-- The recent events with names. An id without a dimension row keeps its event and gets a null name.
SELECT event_id, source_id, source_name, category_id, category_name,
       events.* EXCEPT (event_id, source_id, category_id)
FROM {stage_1} AS events
LEFT JOIN {dim_source} USING (source_id)
LEFT JOIN {dim_category} USING (category_id)
