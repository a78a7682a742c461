"""Directed graphs represented as a vertex table (``id``) and an edge table (``src``, ``dst``).

All algorithms use joins and aggregations, so no graph library is required. Iterative algorithms
run to convergence, checkpoint their state to the shared checkpoint directory and shard the edges
of high-degree vertices.
"""
