"""Jobs over a data folder: each takes ``(spark, data_dir)``, reads the delivered
tables there and returns the job's result as a DataFrame."""
