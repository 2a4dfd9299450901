-- Plays strictly after the stored listens cursor (read as UTC), all columns unchanged.
SELECT l.* FROM listens l
WHERE l.stream_timestamp > (SELECT timezone('UTC', CAST(cdc AS TIMESTAMP)) FROM cdc_cursors
                            WHERE source_table = 'listens')
