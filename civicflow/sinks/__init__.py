"""Writers: raw appends, published snapshots, reports and external databases."""
