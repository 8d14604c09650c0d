SELECT partition_id, msg_offset, msg_key, msg_value,
       if(body IS NULL, 'corrupt', 'invalid_features') AS reason,
       [names[n] FOR n IN range(1, 12) IF body IS NOT NULL AND features[n] IS NULL] AS bad_features
FROM (SELECT *, $feature_names AS names FROM $inputs)
WHERE NOT is_valid
