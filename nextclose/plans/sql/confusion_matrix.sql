-- uses: direction_calls
SELECT run_id, cell // 2 AS direction, cell % 2 AS predicted_direction,
       count(*) FILTER (own_cell = cell) AS row_count
FROM (SELECT run_id, 2 * direction + predicted_direction AS own_cell, unnest([0, 1, 2, 3]) AS cell
      FROM direction_calls)
GROUP BY run_id, cell
