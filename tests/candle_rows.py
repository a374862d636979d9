"""Trades out of order, tied on time, touching both window edges, one window
left empty: (trade_id, symbol, price, quantity, ms after 2024-01-01 UTC)."""

SAMPLE_TRADES = [(3, "A", 104, 0.3, 4999), (2, "A", 101, 0.2, 0), (1, "A", 100, 0.1, 0), (5, "A", 99, 0.4, 2500),
             (4, "A", 107, 0.5, 2500), (6, "A", 105, 1, 5000), (1, "B", 7, 2, 1000), (7, "A", 110, 1, 15000)]
