-- Each site's days with the winter break that contains them, or the next.
-- uses: local_day_bounds
WITH settings AS (
    SELECT site_id, coalesce(TRIMMED(break_start), '11-01') AS opens, coalesce(TRIMMED(break_end), '04-30') AS closes
    FROM bathing_sites
), first_breaks AS (
    SELECT site_id, try_cast('2023-' || opens AS DATE) AS opens, try_cast('2023-' || closes AS DATE) AS closes,
        unnest(range(4)) AS later
    FROM settings
    WHERE regexp_full_match(opens, '[0-9]{1,2}-[0-9]{1,2}') AND regexp_full_match(closes, '[0-9]{1,2}-[0-9]{1,2}')
), breaks AS (
    SELECT
        site_id,
        (opens + to_years(later::INTEGER))::DATE AS break_start,
        (closes + to_years(later::INTEGER + (closes < opens)::INTEGER))::DATE AS break_end
    FROM first_breaks
), days AS (
    SELECT site_id, today, unnest(generate_series(DATE '2024-01-01', today, INTERVAL 1 DAY))::DATE AS date
    FROM local_day_bounds
)
SELECT days.site_id, date, date = today AS is_today, break_start <= date AS break_active, break_start, break_end
FROM days ASOF LEFT JOIN breaks ON days.site_id = breaks.site_id AND date <= break_end
