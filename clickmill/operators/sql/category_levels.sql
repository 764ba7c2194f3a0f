SELECT
    kafka_partition,
    kafka_offset,
    category_code,
    string_split(category_code, '.')[1] AS category_l1,
    string_split(category_code, '.')[2] AS category_l2,
    string_split(category_code, '.')[3] AS category_l3
FROM bronze_events
