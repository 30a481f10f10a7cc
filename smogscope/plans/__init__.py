"""Jobs that compose the operators over stored tables.

Each job reads input tables from a folder, writes its outputs as Parquet
under a work folder, and returns the written result read back (so later
steps start from the stored table, not from a long lineage).
"""
