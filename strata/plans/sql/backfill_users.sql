-- User changes strictly after the backfill start 2026-04-01 00:00:00 UTC.
SELECT * FROM user_changes WHERE updated_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'
