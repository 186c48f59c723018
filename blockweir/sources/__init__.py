"""Input definitions, the contract catalog and job output tables."""
