"""Named jobs: each reads the stored tables of a data folder and returns
the DataFrame it computes.  Functions take ``(spark, data_dir)`` plus
optional parameters and never collect rows."""
