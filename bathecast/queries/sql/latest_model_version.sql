-- Each site's newest registered model version.
SELECT site_id, version AS model_version, trained_at, training_data_until, version + 1 AS next_version,
    count(*) OVER (PARTITION BY site_id) AS n_valid
FROM (
    SELECT *, trunc(parsed)::BIGINT AS version
    FROM (SELECT *, NUMBER(model_version) AS parsed FROM model_registry)
    WHERE abs(parsed) < 1e15
)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY version DESC, row_seq DESC) = 1
