"""LLM labelling of customer reviews, using a taxonomy derived from manually labelled reviews."""
