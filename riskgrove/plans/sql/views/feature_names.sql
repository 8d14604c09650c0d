SELECT list(name ORDER BY place) AS feature_names FROM $fields WHERE place <= 11
