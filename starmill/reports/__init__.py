"""Customer, product, sales and fulfilment reports. Each takes a ``Star`` or the output of ``to_order_lines``.

Window functions run over daily or monthly aggregates, so window size is bounded by the date range, not data volume.
"""
