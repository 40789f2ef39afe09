"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Operators take and return DataFrames. Those that rewrite or annotate documents pass other columns
through, overwriting any that share a name with an output column. The others ignore columns they
do not read. Empty input produces an empty result with the usual schema.
"""
