"""Fitted models, built on MLlib: the TF-IDF vectoriser, topic models, the classifier and clustering."""
