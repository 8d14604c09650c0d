SELECT * FROM $results WHERE probability BETWEEN 0 AND 1
