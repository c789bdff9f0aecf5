SELECT run_id, series, bin,
    bin * 0.1::DOUBLE - 1 AS bin_low,
    count(*) FILTER (
        v >= bin * 0.1::DOUBLE - 1 AND if(bin = 19, v <= 1, v < (bin + 1) * 0.1::DOUBLE - 1)
    ) AS n
FROM (SELECT *, unnest(range(20))::INT AS bin FROM {{charted_series}})
WHERE contains(series, 'minus')
GROUP BY run_id, series, bin
