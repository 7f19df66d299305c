"""Table maintenance: rollups, upserts, backfills, purges and exports."""
