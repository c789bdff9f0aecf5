WITH curves AS (
    SELECT run_id, series, min(v) AS lo, max(v) AS hi,
        stddev_samp(v) * pow(count(*), -0.2) AS h,
        if(
            contains(series, 'minus'),
            0.1::DOUBLE * count(*) FILTER (v BETWEEN -1 AND 1),
            0.02::DOUBLE * count(*) FILTER (v BETWEEN 0 AND 1)
        ) AS area
    FROM {{charted_series}}
    GROUP BY run_id, series
    HAVING hi - lo > 1e-9
),
grid AS (
    SELECT *, if(point = 199, hi, point * ((hi - lo) / 199) + lo) AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM curves)
)
SELECT run_id, series, point, x,
    avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS density,
    density * area AS height
FROM grid JOIN {{charted_series}} USING (run_id, series)
GROUP BY run_id, series, point, x, area
