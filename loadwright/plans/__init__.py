"""Jobs for the ticket warehouse.

Most jobs are paired with a query. The job takes DataFrames, a `Warehouse` and folders, and is the
entry point for schedulers. The query takes `(spark, data_dir)`, runs the job on the tables in that
folder, writes any output to scratch space, and returns the result. A `.sql` file of the same name
defines the expected result in plain DuckDB SQL, and the tests check the query against it.
"""
