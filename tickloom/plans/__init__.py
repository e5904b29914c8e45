"""Multi-step jobs: model builds, quality gates and the full pipeline from the landing zone."""
