"""Slow, row-by-row reference implementations of jobs that cannot be expressed in SQL, using standard library parsers.

They share no code with the library under test. Each function that takes ``tables`` is named after the job it mirrors
and yields that job's rows as dicts, in column order.
"""
