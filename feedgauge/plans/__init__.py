"""Batch jobs and analyses over posts.

Most functions take DataFrames and return a DataFrame. Those named ``run_...`` are jobs: they also
take output paths and are safe to rerun after an interruption.
"""
