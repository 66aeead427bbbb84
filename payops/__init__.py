"""Payment operations analytics on Spark.

Every job is a function that takes a Spark session and a table source and returns a DataFrame.
``payops.plans`` contains the batch jobs, ``payops.streaming`` the streaming jobs and
``payops.models`` the machine learning jobs.
"""
