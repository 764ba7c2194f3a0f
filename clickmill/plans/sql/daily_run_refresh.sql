(WITH silver_events AS (${cleaned_early_messages}) SELECT unnest([1, 2]) AS run_no, * FROM (${daily_metrics}))
UNION ALL
(WITH silver_events AS (${cleaned_messages}) SELECT 3, * FROM (${daily_metrics}))
