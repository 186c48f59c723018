"""Decode, store and analyse a staking protocol's event logs with PySpark."""
