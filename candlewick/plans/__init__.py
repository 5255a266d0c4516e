"""Multi-step batch plans over tables: valid inputs and priced ticks, and
partitioned table writes (overwrite, partition replace, merge)."""
