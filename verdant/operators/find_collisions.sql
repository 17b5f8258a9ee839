-- uses: log
SELECT source_seq, email, activity_ts, activity_type, subject, position, group_size, from_word, to_word
FROM log_marked WHERE group_size > 1
