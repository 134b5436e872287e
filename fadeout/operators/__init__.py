"""DataFrame-to-DataFrame transformations.

Data can be heavily skewed: one user, session or duplicated row may make up a third of the log. No
operator therefore shuffles all of a user's events to one task: per-user values use partial
aggregation and are joined back with ``joins.join_lookup``, and ``ordering`` partitions ordered work.
"""
