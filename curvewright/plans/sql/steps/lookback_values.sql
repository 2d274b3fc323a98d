-- uses: load_series
SELECT * FROM load_series WHERE obs_date >= DATE '2024-06-30' - 1460
