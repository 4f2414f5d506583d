"""Composite dataflows: versioned layer storage, the nightly refresh and partial refreshes."""
