"""DataFrame-to-DataFrame building blocks: validation, staging, spine, marts
and incremental storage."""
