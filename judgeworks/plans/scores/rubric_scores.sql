WITH marks AS (
    SELECT verdict_id, candidate,
        [
            CASE
                WHEN m NOT BETWEEN 0 AND 0.25 THEN NULL
                WHEN m <= 0.10 THEN 1 WHEN m <= 0.18 THEN 2
                WHEN m <= 0.23 THEN 3 WHEN m > 0.23 THEN 4
            END
            FOR m IN [fidelity, accuracy, coverage, clarity]
        ] AS bands,
        CASE WHEN list_count(bands) = 4 THEN fidelity + accuracy + coverage + clarity END
            AS raw_total,
        (CASE
            WHEN major_error THEN 0.2 WHEN key_points_missing THEN 0.5 WHEN minor_omission THEN 0.8
            ELSE 1
        END)::DOUBLE AS cap
    FROM (SELECT DISTINCT * FROM rubric_marks)
)
SELECT verdict_id, candidate,
    bands[1] AS fidelity_band,
    bands[2] AS accuracy_band,
    bands[3] AS coverage_band,
    bands[4] AS clarity_band,
    raw_total,
    cap,
    CASE WHEN raw_total IS NOT NULL THEN least(raw_total, cap) END AS total,
    (total >= 0.9 - 1e-9 AND bands[3] < 4) IS TRUE AS unearned_top
FROM marks
