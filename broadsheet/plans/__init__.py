"""The batch jobs, by area.

A job takes a session and the folder of input tables and returns a DataFrame. One that keeps
tables also takes an `output_dir`; without it, it writes to a new folder under the shared one.
"""
