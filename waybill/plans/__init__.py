"""Multi-step jobs: loading, refreshing and publishing tables."""
