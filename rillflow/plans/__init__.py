"""Jobs grouped by input table; each ``<query>_job(spark, tables)`` returns a DataFrame."""
