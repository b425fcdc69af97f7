"""Property graphs and graph analytics.

The algorithms accept one of two graph representations, which must not contain duplicates or nulls:

* ``memberships`` (``group``, ``member``), where the members of each group form a clique.
  A group of n members requires n rows rather than n(n-1)/2.
* ``links`` (``a``, ``b``), an edge list with one row per undirected edge.
"""
