-- uses: log
SELECT * FROM log_rejects
