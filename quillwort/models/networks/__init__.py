"""Character-level neural networks for classifying short lines, trained data-parallel on Spark."""
