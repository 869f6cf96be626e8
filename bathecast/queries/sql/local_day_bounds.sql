-- Each site's local today, tomorrow and backfill window.
SELECT
    site_id,
    zone,
    timezone(zone, TIMESTAMPTZ '2025-08-16 03:30:00+00') AS now_local,
    now_local::DATE AS today,
    today + INTERVAL 24 HOUR AS tomorrow_start,
    today + INTERVAL 47 HOUR AS tomorrow_end,
    today - 29 AS window_start
FROM (
    SELECT site_id, CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone ELSE 'Europe/Berlin' END
        AS zone
    FROM bathing_sites
)
