"""Entry points for all jobs and reports, each run on a folder of Parquet tables as `query(spark, folder)`.

Queries that write data use their own scratch warehouse and return the result read back from it; the input folder is
never modified. `statements` holds equivalent SQL for each query expressible in SQL, and the tests compare the two.
"""
