"""Generic DataFrame operators: contracts, refinement, checks, warehouse merges, paging, audit queries."""
