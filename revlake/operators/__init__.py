"""DataFrame-to-DataFrame operators: conform, deduplicate, classify, publish and report."""
