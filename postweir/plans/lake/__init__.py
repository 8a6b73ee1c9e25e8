"""Lake table maintenance: incremental loads, merges, migrations and audits."""
