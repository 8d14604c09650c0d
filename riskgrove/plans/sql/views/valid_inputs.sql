SELECT * EXCLUDE (predicted, probability, actual) FROM $inputs WHERE is_valid
