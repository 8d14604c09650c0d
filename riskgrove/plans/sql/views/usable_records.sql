SELECT * FROM $complete_records WHERE death_event IN (0, 1)
