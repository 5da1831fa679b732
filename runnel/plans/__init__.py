"""Jobs over the landed tables. Each job is a function of (spark, base folder)
returning a DataFrame; parameters have defaults. Where a job's result can be
stated in SQL, a constant beside it holds that SQL for DuckDB over the same
tables (registered as views under the table names), used by the tests."""
