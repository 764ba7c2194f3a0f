-- The clean events among the messages sent before the month's last week.
WITH early AS (FROM event_messages WHERE epoch_us(msg_timestamp) < epoch_us(TIMESTAMP '2019-10-25'))
SELECT * FROM (WITH event_messages AS (FROM early) SELECT * FROM (${cleaned_messages}))
