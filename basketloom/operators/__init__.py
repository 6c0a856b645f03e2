"""Domain-agnostic DataFrame operators: ranking, graph algorithms, skew handling and inference."""
