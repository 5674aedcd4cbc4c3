"""DataFrame-to-DataFrame transformations.

Staging and export DataFrames must include their partition column, as they do when read from the warehouse.
Use ``Table.conform`` to add it to data from other sources.
"""
