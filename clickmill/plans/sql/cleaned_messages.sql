WITH bronze_events AS (${decoded_messages}) SELECT * FROM (${cleaned_events})
