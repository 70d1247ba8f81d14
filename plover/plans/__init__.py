"""Jobs over a dataset folder: each function binds operators to the folder's tables.

Functions named after a result take ``(spark, base)`` - a session and the dataset folder - and
return a lazy DataFrame (jobs that must publish tables write them first and return the published
table). Functions named ``run_*`` are the batch jobs with explicit input and output paths.
"""
