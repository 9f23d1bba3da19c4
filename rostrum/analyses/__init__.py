"""Analysis functions that transform a DataFrame of speeches into a DataFrame of results."""
