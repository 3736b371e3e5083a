"""Live views: tables maintained incrementally by streaming queries.

No view uses a watermark. Arbitrarily late events and repeated deliveries are handled, and
results do not depend on micro-batch boundaries.
"""
