"""Nearest-neighbour searches over documents, points and DNA sequences.

Spark routes each probe to the cells that a distance bound cannot prune. Each task then compares one
tile of probes and items and keeps the nearest. The ``*_kernel`` modules implement that last step.
"""
