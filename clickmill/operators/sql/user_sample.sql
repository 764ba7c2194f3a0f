SELECT * FROM export_rows WHERE row_no IN (SELECT row_no FROM (${typed_events}) WHERE user_id % 70 = 0)
