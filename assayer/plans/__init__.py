"""Ready-made jobs over a folder of input tables, one function per job.

Each function takes ``(spark, folder)``, reads the tables it needs from that
folder and returns the job's result as a DataFrame.
"""
