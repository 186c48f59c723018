"""Protocol views and analyses, implemented as transformations from event DataFrames to a result DataFrame.

Arguments are named after the history tables (``curation``, ``allocations``, ``rewards``, ``fees``,
``disputes``, ``escrow``, ``transfers``), but also accept live tables or any subset of blocks.
Amounts are returned as exact decimals in base units unless documented otherwise.
"""
