"""Batch jobs that write. Each takes a session, a source folder and a target folder.

A job that was stopped is resumed by running it again with the same target. Without a target it
makes a trial run in scratch space. Each returns an account of what it did, read from its output.
"""
