"""Reading and writing tables: raw extracts, typed tables, snapshots and exports."""
