"""Column expressions shared by the operators: amounts, dates, text windows,
header patterns and the JSON view of model replies.
"""
