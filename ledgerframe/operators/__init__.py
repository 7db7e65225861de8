"""Table-level operators: keys, constraints, snapshots, deletes, spatial joins."""
