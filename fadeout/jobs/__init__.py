"""Schedulable jobs. Each takes its tables and folders as parameters.

Jobs with a ``trigger`` run until their stream terminates; with ``AVAILABLE_NOW``, that is once the
backlog is processed. They store a checkpoint in the workspace, and the next run resumes from it.
"""
