"""Graph analyses of the payment network between addresses.

Intermediate results are materialized every few iterations to keep query plans short and survive
executor loss. Traversals run until convergence, with no limit on path length.
"""
