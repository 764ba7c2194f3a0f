-- The instant that ingested_at states, in microseconds since 1970.
CASE
    WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
    THEN epoch_us(try_cast(ingested_at AS TIMESTAMPTZ))
END
