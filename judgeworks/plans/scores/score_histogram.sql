SELECT run_id, series AS candidate, bin,
    bin * 0.02::DOUBLE AS bin_low,
    count(*) FILTER (
        v >= bin * 0.02::DOUBLE AND if(bin = 49, v <= 1, v < (bin + 1) * 0.02::DOUBLE)
    ) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM {{charted_series}})
WHERE NOT contains(series, 'minus')
GROUP BY run_id, series, bin
