SELECT kind,
       block_number // 81920 * 81920 AS window_start,
       count(*) FILTER (is_ours) AS ours,
       count(DISTINCT id) FILTER (NOT is_ours) AS theirs,
       ours - theirs AS gap,
       gap / nullif(theirs, 0) AS relative_gap
FROM {{compared_payments}}
GROUP BY kind, window_start
