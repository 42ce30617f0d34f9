"""Whole jobs and the named queries that run them.

* ``jobs``             raw lines to tables and text reports.
* ``incremental``      file-by-file loads and merges that survive restarts.
* ``log_queries``      queries over the raw play log.
* ``listens_queries``  queries over the client-typed plays.
* ``feed_queries``     queries over the play message feed (streaming).
* ``combined_queries`` queries over all three sources together.
* ``workspace``        run folders under the session's checkpoint folder.
"""
