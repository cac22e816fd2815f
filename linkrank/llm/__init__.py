"""Preparation of training text: filtering, deduplication, tokenising, scoring, packing.

Every operator takes DataFrames and returns DataFrames.  Functions that run in
Python workers live in this package, so it must be importable on the executors
(installed there, or shipped with ``--py-files``).
"""
