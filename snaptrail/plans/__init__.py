"""Composed jobs over the landed and ledger tables.

Each public function takes ``(spark, tables_dir)``: it reads the tables below
``tables_dir`` with declared schemas and returns a lazy DataFrame.
"""
