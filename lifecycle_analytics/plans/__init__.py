"""Jobs that bind operators to the source tables of a folder.

Every job takes ``(spark, source)``, where ``source`` is a folder holding
one Parquet table per name, and returns a lazy DataFrame (jobs that publish
tables return the published result, read back).
"""
