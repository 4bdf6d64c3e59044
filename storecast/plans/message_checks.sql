-- Chat message validation: the text is required.
SELECT message_id, message IS NOT NULL AS accepted FROM agent_messages
