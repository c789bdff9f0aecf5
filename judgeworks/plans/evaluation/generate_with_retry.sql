WITH draws AS (
    SELECT *, ('0x' || left(md5(full_message || ':try' || attempts), 8))::BIGINT % 10 AS fault
    FROM (SELECT *, unnest([1, 2, 3]) AS attempts FROM {{prepare_records}})
)
SELECT record_id, attempts, fault > 3 AS success,
    CASE WHEN fault > 3 THEN md5(full_message) END AS content,
    ['rate_limit', 'rate_limit', 'timeout', 'rejected'][fault + 1] AS error
FROM draws
WHERE fault >= 3 OR attempts = 3
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY attempts) = 1
