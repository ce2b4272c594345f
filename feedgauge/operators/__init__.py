"""General-purpose DataFrame algorithms that give exact results and tolerate heavy key skew."""
