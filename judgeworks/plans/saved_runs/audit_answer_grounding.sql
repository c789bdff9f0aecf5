WITH texts AS (
    SELECT run_id, record_index,
        unnest(['source', 'reference_answer', 'base_answer', 'fine_tuned_answer']) AS candidate,
        unnest([coalesce(full_message, ''), ckp_answer, o4_pv_answer, o4_ft_answer]) AS text
    FROM saved_answers
),
split AS MATERIALIZED (
    SELECT run_id, record_index, candidate,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\pL\pM\pN]+'
        ) AS words,
        list_distinct(regexp_extract_all(text, '[0-9]+([.,][0-9]+)*')) AS figures
    FROM texts
    WHERE text <> '' OR candidate = 'source'
),
parts AS (
    SELECT *,
        list_distinct([
            concat_ws(' ', three[1], three[2], three[3])
            FOR three IN list_zip(words, words[2:], words[3:], true)
        ]) AS phrases
    FROM split
)
SELECT run_id, record_index, a.candidate,
    len(a.phrases) AS n_phrases,
    len(list_intersect(a.phrases, s.phrases)) AS n_supported,
    n_supported / nullif(n_phrases, 0) AS support,
    len(a.figures) AS n_figures,
    coalesce(
        array_to_string(list_sort([f FOR f IN a.figures IF NOT list_contains(s.figures, f)]), ' '),
        ''
    ) AS unsupported_figures
FROM parts AS a JOIN parts AS s USING (run_id, record_index)
WHERE s.candidate = 'source' AND a.candidate <> 'source'
