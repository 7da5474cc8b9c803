"""End-to-end jobs of the three domains.

Each job is a function of a SparkSession and the folder of landed source
tables (plus its parameters) that returns a DataFrame; jobs that publish a
table write it and return the table read back.
"""
