SELECT partition_id, msg_offset, record_id, probability,
       CASE WHEN r.actual IN (0, 1) THEN r.actual
            WHEN c.death_event IN (0, 1) THEN c.death_event END AS actual,
       CASE WHEN r.actual IN (0, 1) THEN 'message'
            WHEN c.death_event IN (0, 1) THEN 'table' ELSE 'none' END AS label_source
FROM $scored_results r LEFT JOIN clinical_records c ON r.msg_key = encode('record_' || c.record_id)
