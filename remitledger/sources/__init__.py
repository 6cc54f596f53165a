"""Reading raw tables with explicit schemas, listing and decoding files,
reading text folders, and writing ledgers and stage tables.
"""
