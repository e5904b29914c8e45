SELECT * EXCLUDE (inserted_at) FROM {landed_snapshots}
