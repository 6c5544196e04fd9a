"""Analyses of the dependency graph, in which procedures, views and functions reference tables and each other.

Iterative algorithms write each iteration to the shared checkpoint directory and run until convergence. They use
shortcut edges along chains, so deeply nested views add only a few iterations rather than one per level.
"""
