WITH silver_staged AS (${cleaned_messages}) SELECT * FROM (${quality_report})
