SELECT * REPLACE (coalesce(id, 'N/A') AS id, coalesce(predicted, 0) AS predicted,
                  coalesce(probability, 0) AS probability)
FROM $results
