"""Query plan building blocks that keep jobs balanced and fault-tolerant on a large cluster."""
