-- Each message with its payload as text if that is a UTF-8 JSON object, and otherwise with null.
SELECT
    * EXCLUDE (content),
    CASE
        WHEN json_valid(content) AND regexp_full_match(content, '(?s)\s*\{("([^"\\]|\\.)*"|[^"I])*') THEN content
    END AS payload
FROM (SELECT *, try(decode(msg_value)) AS content FROM event_messages)
