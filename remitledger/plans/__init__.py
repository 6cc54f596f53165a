"""Whole pipelines and jobs, and the named queries built from the operators.
Every query function takes (spark, tables_folder) and returns a lazy DataFrame.
"""
