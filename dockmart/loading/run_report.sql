-- The three runs of the given load, from the including statement's taken rows and winners.
WITH counted AS (
    SELECT run,
           (SELECT greatest(max(updated_ts), TIMESTAMP '1900-01-01') FROM taken t WHERE t.run < r.run) AS mark_before,
           (SELECT greatest(max(updated_ts), TIMESTAMP '1900-01-01') FROM taken t WHERE t.run <= r.run) AS mark_after,
           (SELECT count(*) FROM taken t WHERE t.run = r.run) AS taken,
           (SELECT count(*) FROM ${$1} WHERE first_run = r.run) AS inserted,
           (SELECT count(*) FROM winners w WHERE w.run = r.run) AS written
    FROM (VALUES (1), (2), (3)) r(run)
)
SELECT '$1' AS load_name, * EXCLUDE (written), written - inserted AS updated, taken - written AS set_aside FROM counted
