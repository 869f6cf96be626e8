-- A backfill adds exactly what its dry run counts.
-- uses: run_backfill_dry
SELECT * FROM run_backfill_dry
