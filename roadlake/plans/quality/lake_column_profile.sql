-- uses: lake_columns, lake_rows
WITH figures AS (
    SELECT feed || '_data' AS table_name, count(*) AS total_rows,
        {filled: count(COLUMNS(* EXCLUDE (feed))), different: count(DISTINCT COLUMNS(* EXCLUDE (feed))),
            longest: max(length(COLUMNS(* EXCLUDE (feed))::VARCHAR))} AS "\0"
    FROM lake_rows
    GROUP BY feed
)
SELECT table_name, column_name, coalesce(total_rows, 0) AS total_rows,
    coalesce(total_rows - figure.filled, 0) AS null_rows,
    coalesce(figure.different, 0) AS distinct_values,
    if(data_type = 'string', figure.longest, NULL)::INTEGER AS max_length
FROM lake_columns
LEFT JOIN (UNPIVOT figures ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE figure)
    USING (table_name, column_name)
