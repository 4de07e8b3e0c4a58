WITH RECURSIVE links AS MATERIALIZED {{transfer_links}},
labels (account_id, component_id) USING KEY (account_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(changed.component_id)
    FROM labels changed
    JOIN links ON here = changed.account_id
    JOIN recurring.labels known ON known.account_id = there AND changed.component_id < known.component_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
