"""Jobs from tables to tables.  Functions that take DataFrames build plans;
functions that take ``(spark, tables_dir)`` read the input folder, run a whole
job and return its result DataFrame."""
