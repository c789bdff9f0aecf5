WITH ranged AS (
    SELECT *, min(v) OVER own AS lowest, max(v) OVER own AS highest
    FROM {{charted_series}}
    WHERE NOT starts_with(series, 'reference_minus')
    WINDOW own AS (PARTITION BY run_id, series)
),
binned AS (
    SELECT *,
        if(lowest = highest, lowest - 0.5, lowest) AS lo,
        (if(lowest = highest, highest + 0.5, highest) - lo) / 30 AS bin_width,
        unnest(range(30))::INT AS bin
    FROM ranged
)
SELECT run_id, series, bin,
    bin * bin_width + lo AS bin_low,
    bin_width,
    count(*) FILTER (
        v >= bin * bin_width + lo AND (bin = 29 OR v < (bin + 1) * bin_width + lo)
    ) AS n
FROM binned
GROUP BY run_id, series, bin, lo, bin_width
