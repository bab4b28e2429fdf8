"""Entry points for all jobs and reports. Each takes a SparkSession and a directory of input tables.

The input directory is never modified. Jobs write to a new scratch directory in the cluster's shared storage.
"""
