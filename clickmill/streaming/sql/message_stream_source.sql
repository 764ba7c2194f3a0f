SELECT * FROM event_messages
