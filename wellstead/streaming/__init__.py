"""Tables maintained incrementally with Structured Streaming.

Late data is never dropped: precedence is determined by source order rather than arrival order, so
there are no watermarks and results do not depend on micro-batch boundaries.
"""
