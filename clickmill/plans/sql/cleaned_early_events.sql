WITH early AS (FROM bronze_events WHERE ingested_at < '2019-10-25')
FROM (WITH bronze_events AS (FROM early) ${cleaned_events})
