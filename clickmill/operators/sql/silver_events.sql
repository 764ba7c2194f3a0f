SELECT * FROM (${cleaned_events})
