-- uses: lake_columns, lake_rows
SELECT *, (SELECT count(*) FROM lake_rows WHERE feed || '_data' = table_name) AS table_rows FROM lake_columns
