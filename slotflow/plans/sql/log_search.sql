WITH {log_messages}
SELECT * FROM messages WHERE regexp_full_match(message, '.*(reels|credits).*')
