"""The jobs, as functions of (spark, tables_dir) returning a DataFrame."""
