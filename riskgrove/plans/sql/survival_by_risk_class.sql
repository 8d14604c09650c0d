WITH subjects AS (
    SELECT *, $current_model_id AS model_id FROM $usable_records WHERE follow_up_days >= 0
), days AS (
    SELECT predicted, follow_up_days,
           sum(count(*)) OVER (PARTITION BY predicted ORDER BY follow_up_days DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (death_event = 1) AS deaths,
           count(*) FILTER (death_event = 0) AS censored
    FROM $scored_subjects
    GROUP BY predicted, follow_up_days
)
SELECT *, product(1 - deaths / at_risk) OVER so_far AS survival,
       nullif(survival, 0)
           * sqrt(sum(deaths / nullif(at_risk * (at_risk - deaths), 0)) OVER so_far) AS std_error
FROM days
WINDOW so_far AS (PARTITION BY predicted ORDER BY follow_up_days)
