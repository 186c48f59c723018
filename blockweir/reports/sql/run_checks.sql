WITH pins (check_name, measure, expected) AS (
    VALUES ('populations', 'deployments_ever_signalled', 13884),
           ('populations', 'still_signalled', 7621),
           ('populations', 'deployments_with_open_alloc', 6787),
           ('port-queue', 'unserved_signalled', 3851),
           ('port-queue', 'unserved_over_1000', 63),
           ('port-queue', 'largest_net_signal', 54336)
),
figures AS (
    UNPIVOT (FROM {{check_populations}} UNION ALL BY NAME FROM {{check_port_queue}})
    ON COLUMNS(*) INTO NAME measure VALUE actual
)
SELECT check_name, measure, actual, expected::BIGINT AS expected, coalesce(actual = expected, false) AS passed
FROM pins
LEFT JOIN figures USING (measure)
