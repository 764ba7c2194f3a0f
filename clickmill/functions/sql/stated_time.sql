-- The instant that event_time states, in UTC.
CASE
    WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?')
        AND event_time NOT LIKE '0000%'
    THEN try_strptime(event_time[:19], '%Y-%m-%d %H:%M:%S')
END
