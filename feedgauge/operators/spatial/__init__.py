"""Neighbour search, clustering and visualisation of points.

A points DataFrame has a unique ``id`` and a fixed-length ``vector`` of doubles. Distances are
Euclidean, and a ``DistanceMetric`` specifies which coordinates are categorical. Spark partitions
and shuffles the points; NumPy does the arithmetic inside each task, on blocks of bounded size.
"""
