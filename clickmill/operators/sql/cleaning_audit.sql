SELECT
    bronze_rows,
    bronze_rows - valid_rows AS invalid_rows,
    valid_rows - silver_rows AS duplicate_rows,
    silver_rows,
    bronze_rows - silver_rows AS dropped
FROM (
    SELECT
        count(*) AS bronze_rows,
        count(*) FILTER (${valid_row}) AS valid_rows,
        (SELECT count(*) FROM (${cleaned_events})) AS silver_rows
    FROM bronze_events
)
