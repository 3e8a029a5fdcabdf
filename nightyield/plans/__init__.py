"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They configure the operators and jobs with the settings in ``plans.setup``. Any output is written to a new directory
under ``spark.checkpoint.dir``, whose path is logged; the jobs themselves take explicit paths.
"""
