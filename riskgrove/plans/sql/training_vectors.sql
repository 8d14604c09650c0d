SELECT record_id, features, death_event AS label FROM $complete_records
