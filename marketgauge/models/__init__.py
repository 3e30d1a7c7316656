"""Model-based and iterative jobs: prediction, clustering, recommendation, adjusted comparisons."""
