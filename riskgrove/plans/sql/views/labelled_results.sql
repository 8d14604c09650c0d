SELECT * FROM $scored_results WHERE actual IN (0, 1)
