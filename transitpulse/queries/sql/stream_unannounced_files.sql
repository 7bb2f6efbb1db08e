SELECT path, source, timezone('UTC', modification_time) AS modification_time, length
FROM ($files) files
WHERE NOT EXISTS (
    SELECT 1 FROM ($summaries)
    WHERE hdfs_path = files.path AND abs(epoch_us(sent_at) - epoch_us(files.modification_time)) <= 600000000
)
