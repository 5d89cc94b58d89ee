"""Jobs: each reads the tables below a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write a table put it below the
shared work folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""
