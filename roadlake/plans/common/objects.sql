-- Every message with its text, and with doc set if that text is one JSON object.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
